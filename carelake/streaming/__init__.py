"""Structured Streaming jobs: running counts, windowed request rates and request scoring.

Every job takes a checkpoint folder, so a stopped query resumes where it left
off, and writes to a durable sink that batch code can read.
"""
