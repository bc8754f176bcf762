"""Column expressions: archive-name parsing and field cleaning, all native Spark functions."""
