"""Batch jobs that write warehouse tables. Each is safe to interrupt and rerun."""
