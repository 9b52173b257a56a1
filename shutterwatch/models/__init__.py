"""Classifiers and the anomaly scorer, each bundled with its fitted encoders."""
