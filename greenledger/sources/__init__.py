"""Sources and sinks: feed tables, CSV files, the raw zone and relational databases."""
