"""Readers and writers: tables by name, CSV text and files, row positions, audit tables."""
