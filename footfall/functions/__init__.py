"""Column expressions for parsing timestamps, numbers, labels and strict JSON."""
