"""Readers and writers: landed feeds, topic logs, response bodies, index tables and training files."""
