"""Batch jobs: each reads from input paths, writes to output paths and returns its main result."""
