"""Structured Streaming versions of the incremental chart jobs.

Each ``start_*`` function takes a streaming DataFrame (or a folder to read as
a file stream), a checkpoint location and an output location, and returns the
started query. Progress is saved in the checkpoint, so a stopped job resumes
where it left off; ``trigger="available"`` processes all available input and
stops, which suits scheduled runs.
"""
