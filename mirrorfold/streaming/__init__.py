"""Structured Streaming jobs: the change egress and its restart."""
