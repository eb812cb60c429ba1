"""Column expressions for timestamps, numbers, keys and signal rules."""
