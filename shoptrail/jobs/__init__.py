"""Batch jobs that read an input and commit their tables to an output directory."""
