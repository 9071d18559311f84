"""Readers and writers for input tables, result tables, backups, snapshots, traffic archives and bus messages."""
