"""Streaming loads and incrementally maintained summary tables."""
