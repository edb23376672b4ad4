"""Readers and writers: input tables, raw archives, the hourly store and snapshots."""
