"""Batch jobs that read their inputs, apply operators and write to named subfolders of an output folder.

Each job overwrites its own subfolders and leaves the rest of the output folder unchanged.
"""
