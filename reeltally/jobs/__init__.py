"""Batch jobs that write to caller-supplied locations and are safe to rerun."""
