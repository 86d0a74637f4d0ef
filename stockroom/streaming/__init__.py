"""Structured Streaming jobs: the clickstream and stock positions kept current."""
