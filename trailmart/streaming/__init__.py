"""Structured Streaming queries over the shop topic and the web logs, and their result tables."""
