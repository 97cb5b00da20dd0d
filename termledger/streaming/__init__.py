"""Structured Streaming jobs: feed intake and a continuously maintained ledger."""
