"""Batch jobs that update the store or publish models. Each is safe to interrupt and rerun."""
