"""Column expressions shared by the operators: labels, measures, dates."""
