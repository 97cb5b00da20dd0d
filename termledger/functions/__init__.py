"""Column expressions shared by the operators: quarters, money, working days."""
