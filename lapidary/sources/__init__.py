"""Readers and writers: landed tables, files, change pulls and exports."""
