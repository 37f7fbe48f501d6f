"""Forecasting models, fitted to many hourly series at once."""
