"""Readers and writers: input tables, landed files, CSV exports and published outputs."""
