"""Column expressions and per-row helpers used by the operators."""
