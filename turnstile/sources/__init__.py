"""Readers and writers: landed tables, stored pages, snapshots and reports."""
