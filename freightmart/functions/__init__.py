"""Column expressions used across the package (no DataFrame in, Column out)."""
