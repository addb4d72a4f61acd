"""Column expressions shared by the operators: strict parsing, times, encoding."""
