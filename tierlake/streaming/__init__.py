"""Structured Streaming jobs that keep bronze tables and tallies current."""
