"""Column functions: request checks, price rounding, wire keys and times, alert texts."""
