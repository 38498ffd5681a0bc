"""Operators that turn a raw corpus into training data for language models.

Spark handles partitioning, shuffles and joins. Within a task, text is processed as Arrow buffers
with numpy, a few megabytes at a time.
"""
