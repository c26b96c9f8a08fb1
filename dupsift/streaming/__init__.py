"""Arrival feed jobs: deduplicated deliveries, upserts and Structured Streaming queries."""
