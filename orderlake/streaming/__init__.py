"""Structured Streaming versions of the layer jobs and live order metrics."""
