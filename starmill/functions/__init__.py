"""Column expressions for data cleaning and arithmetic."""
