"""Readers and writers: landing feeds, snapshots, tables and sinks."""
