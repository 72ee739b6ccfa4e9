"""Readers and writers: landed pages, station exports, the CSV store, bronze, landing batches, archive."""
