"""Structured Streaming jobs: feed ingest, rating upserts, hourly counts, request serving."""
