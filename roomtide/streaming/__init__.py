"""Structured Streaming jobs. Each takes streaming DataFrames and a lake, and returns a job that is ready to start."""
