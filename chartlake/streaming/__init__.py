"""Structured Streaming versions of the loads and monitors, with checkpoint recovery."""
