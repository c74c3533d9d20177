"""Whole jobs: batch ETL of the listing export and of raw CSV exports, and runnable job entry points."""
