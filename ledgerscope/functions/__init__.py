"""Column expressions shared by the operators (money, status, parsing, calendar)."""
