"""Data quality tests and column profiles."""
