"""Batch jobs that keep the stored tables up to date. Each is safe to rerun after an interruption at any point."""
