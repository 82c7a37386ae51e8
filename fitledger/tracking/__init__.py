"""Tracked runs, their predictions and metric points, and the model registry."""
