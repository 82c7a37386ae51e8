"""Fourteen regression models, with model persistence and hyperparameter tuning."""
