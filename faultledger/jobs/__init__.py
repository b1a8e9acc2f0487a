"""Batch jobs that read and write the lake. Every job is safe to rerun after an interruption."""
