"""Batch jobs that ingest the sources into the stores and keep the stored tables up to date."""
