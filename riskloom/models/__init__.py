"""Classifier training, scoring and persistence."""
