"""Structured Streaming jobs for incoming vectors, text files and run labels."""
