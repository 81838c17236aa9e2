"""Batch jobs that modify a lakehouse: maintenance, rebuilds, merges and reports."""
