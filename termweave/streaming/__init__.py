"""Structured Streaming jobs: landed pages and ledger events processed as they arrive."""
