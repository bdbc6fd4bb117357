"""Readers and writers of the stored tables, listings, snapshots and the message log."""
