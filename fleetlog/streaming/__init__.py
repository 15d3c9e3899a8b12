"""Structured Streaming jobs that keep the event table and its views up to date."""
