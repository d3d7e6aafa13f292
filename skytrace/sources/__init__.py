"""Scans and sinks: table reads, landed snapshots, keyed messages, history."""
