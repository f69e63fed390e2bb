"""Structured Streaming jobs over the landing zone.

Each job reads newly landed JSON files as a stream with the fixed reading
schema and keeps its progress in a checkpoint folder, so a run stopped at
any point and restarted resumes where it stopped: no file is loaded twice
and none is missed.  The jobs are meant to be triggered with
``availableNow``: process everything that has landed, then stop;
``max_files_per_trigger`` splits a large backlog into bounded micro-batches.
"""

__all__ = [
]
