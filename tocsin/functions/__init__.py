"""Column expressions for timestamps, CSV and JSON parsing, error metrics and model predictions."""
