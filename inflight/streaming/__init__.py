"""Structured Streaming jobs: enrichment, routing, call metrics and cache upkeep."""
