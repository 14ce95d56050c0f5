"""Business domains. Each has `models` (pure functions), jobs that materialize them, `queries` and their `sql`."""
