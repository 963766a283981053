"""Shapley values per row and feature, and their summary tables."""
