"""Cross-domain jobs and queries."""
