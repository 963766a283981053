"""Workflows that compose the operators: training set preparation, end-to-end runs, experiments and retraining."""
