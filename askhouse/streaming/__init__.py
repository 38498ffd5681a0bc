"""Structured Streaming jobs that process export files as they arrive.

Records can arrive years late and must not be dropped, so no job sets a watermark. State holds
only keys and counts, and is stored on disk in RocksDB. Every job resumes from its checkpoint
without losing or duplicating rows.
"""
