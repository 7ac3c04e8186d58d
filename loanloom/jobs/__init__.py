"""Batch jobs that populate the warehouse. Each is idempotent and safe to rerun after an interruption."""
