"""Streaming jobs. Each stores its tables and checkpoint in one directory and resumes from it on restart."""
