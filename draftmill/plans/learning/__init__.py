"""Forecasting, classification and clustering models trained on the feeds."""
