"""Structured Streaming jobs that keep tables current as pages land."""
