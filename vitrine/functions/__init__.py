"""Column expressions shared by the operators: money text and card text."""
