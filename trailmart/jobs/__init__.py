"""Runnable jobs: each reads its sources, applies operators and publishes a result."""
