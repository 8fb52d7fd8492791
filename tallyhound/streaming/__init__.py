"""Structured Streaming jobs over file sources.

Each job stores its tables and checkpoints in one output folder, and resumes from those checkpoints
on restart. No job uses a watermark, so late records are never dropped.
"""
