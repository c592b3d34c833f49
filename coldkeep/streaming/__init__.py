"""Structured Streaming over landed export files: curated ingest and change intake."""
