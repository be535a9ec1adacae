"""Read-only reports and data quality checks on deliveries, the ledger and the registry."""
