"""Column expressions shared by every check."""
