"""Structured Streaming jobs: feed upserts, running rates, daily counts and file ingest."""
