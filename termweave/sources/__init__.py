"""Readers for landed inputs and the term store."""
