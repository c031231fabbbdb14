"""Structured Streaming jobs for the ward feed and incoming patient files.

Each job is a class that takes an output directory. ``writer`` returns a configured stream writer
that can be started with any trigger, and ``result`` reads the output committed so far. A job
restarted on the same directory resumes from its checkpoint without losing or duplicating rows.
"""
