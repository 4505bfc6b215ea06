"""Idempotent batch jobs that modify a store while its ingestion is stopped."""
