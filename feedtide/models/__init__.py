"""Forecasting, clustering and topic models trained on the raw tables."""
