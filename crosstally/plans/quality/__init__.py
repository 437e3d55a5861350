"""Data quality tests, violation reports and diagnostics."""
