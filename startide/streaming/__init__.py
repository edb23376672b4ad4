"""Structured Streaming jobs: hourly counts of the live feed and the archive-fed trending board."""
