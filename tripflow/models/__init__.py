"""Forecasting, prediction and clustering models trained on trip data."""
