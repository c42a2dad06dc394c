"""Read-only reports on the warehouse layers: audits, data quality, personal records and trends."""
