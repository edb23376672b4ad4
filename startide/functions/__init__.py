"""Column expressions and time helpers shared by the operators."""
