"""Structured Streaming jobs: daily closes from prints, current bars and the index series."""
