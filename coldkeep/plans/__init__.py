"""Multi-step pipelines that publish, verify, purge and maintain the archive."""
