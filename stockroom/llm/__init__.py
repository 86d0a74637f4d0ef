"""Training-text operators: scoring, redaction, deduplication, packing and web archives."""
