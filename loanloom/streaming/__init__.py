"""Structured Streaming jobs that keep tables up to date between nightly builds.

The jobs never drop late data and their micro-batch writes are idempotent, so their output does not depend on arrival
order, batch boundaries or restarts.
"""
