"""Readers for visit tables and CSV exports, and storage for results."""
