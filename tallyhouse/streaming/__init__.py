"""Structured Streaming jobs: the message loader, alerts and live totals."""
