"""Column expressions shared by the operators (JSON, numbers, dates)."""
