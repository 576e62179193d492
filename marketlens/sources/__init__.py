"""Readers and writers: landed tables, bar files, search responses, saved tables."""
