"""End-to-end plans: publishing loads into the warehouse, batch ETL variants,
staged runs and restatement of late rows."""
