"""Readers and writers for file layouts, configurable connectors and versioned tables."""
