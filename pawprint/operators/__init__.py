"""General DataFrame operators: deduplication, keyed merges, quotas, validation,
ordering and the daily report. None of them knows about pets or GIFs; the keys,
columns and categories are parameters."""
