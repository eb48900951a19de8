"""Batch jobs that write data: full loads, publishing, merges and exports."""
