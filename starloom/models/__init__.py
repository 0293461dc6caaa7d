"""Prediction, forecasting and recommendation models trained on historical orders."""
