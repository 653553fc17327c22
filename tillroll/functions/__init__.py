"""Column expressions that return null on invalid input instead of raising, in any ANSI setting."""
