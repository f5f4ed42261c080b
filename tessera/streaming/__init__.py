"""Structured Streaming jobs: order-line ingest, monthly totals, admissions daily totals."""
