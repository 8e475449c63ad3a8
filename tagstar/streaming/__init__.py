"""Structured Streaming forms of the feed and archive jobs."""
