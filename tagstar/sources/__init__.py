"""Readers and writers: source tables, zipped CSV archives, the raw feed, lake and warehouse."""
