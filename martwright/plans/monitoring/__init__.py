"""Source monitoring across all domains: freshness, data quality violations and profiling."""
