"""Readers and writers: stored tables, the two CSV dialects, the raw loader."""
