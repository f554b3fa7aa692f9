"""Jobs of the warehouse: sales, telemetry, customers, staff, quality gates,
incremental loads and full refreshes."""
