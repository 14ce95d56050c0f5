"""Domain-agnostic table operations."""
