"""Readers and writers: input tables, raw patient files, saved tables and results folders."""
