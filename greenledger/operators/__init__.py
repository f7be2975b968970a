"""DataFrame-to-DataFrame operators of the warehouse: parsing, cleaning,
reconciliation, dimensions, facts, checks, diagnostics and rollups."""
