"""Column expressions shared by the operators: time parsing, the slot hash and display text."""
