"""Storage layer: input tables, stored tables, the lakehouse layout and scratch space."""
