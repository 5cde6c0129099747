"""Batch jobs that read and update a store. Each can be restarted after an interruption."""
