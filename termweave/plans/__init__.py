"""Whole jobs: loads, deletes and the query catalog over a folder of tables."""
