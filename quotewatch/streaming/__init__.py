"""Structured Streaming jobs: replay, keyed bars, alerts, tap and subscription."""
