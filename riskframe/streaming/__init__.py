"""Streaming jobs: sources read as streams, merged into tables per micro-batch."""
