"""Readers and writers: the listing export, CSV files, export lines and catalog tables."""
