"""Readers and writers: stored tables, landed files, streams and databases."""
