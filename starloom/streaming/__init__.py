"""Structured Streaming jobs: replies and observations read as streams with
declared schemas, state kept under a checkpoint folder, safe to stop and
restart."""
