"""Streaming jobs.

Each job reads a table's files as a stream, processes all available files and returns its result.
When rerun with the same ``output_dir``, it resumes from its checkpoint with exactly-once
semantics. No job sets a watermark, because late data must always be included.
"""
