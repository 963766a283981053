"""Column expressions and shared conversion helpers for Arrow tasks."""
