"""Column expressions that return null on invalid input instead of raising an error."""
