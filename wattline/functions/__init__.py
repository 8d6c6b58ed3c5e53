"""Column expressions shared by the operators: parsing, calendar and exact arithmetic."""
