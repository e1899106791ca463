"""Column builders shared by the operators: rule predicates, dates and rounding."""
