"""Column expressions shared by the operators: search patterns, month-first date text and text widths."""
