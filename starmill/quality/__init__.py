"""Data quality checks, which return the failing rows, and data profiling."""
