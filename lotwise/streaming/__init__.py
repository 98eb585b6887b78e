"""Structured Streaming jobs.

Each job owns a folder that holds both its tables and its stream checkpoints. `start` takes streaming DataFrames and
returns the running queries. A job can be stopped at any point and restarted on the same folder without data loss
or duplicates.
"""
