"""Data quality checks and profiling for stored resources."""
