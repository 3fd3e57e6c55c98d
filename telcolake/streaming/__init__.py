"""Structured Streaming jobs: landing-file streams into Silver, marts, topics and Bronze.

Every job reads files as they arrive (file source with a fixed schema), keeps
its progress in a checkpoint, and writes through sinks that are idempotent per
micro-batch id, so a stop, a restart or a replayed batch neither loses nor
duplicates rows.
"""
