"""Structured Streaming jobs. Each batch is one commit, so restarts never lose or duplicate data."""
