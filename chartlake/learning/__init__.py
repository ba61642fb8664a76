"""Forecasting, classification, clustering, recommendation and topic models trained on lake data."""
