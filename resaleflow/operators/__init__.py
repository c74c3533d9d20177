"""Listing operators: cleaning, slicing, reports, dashboard panels, views, quality checks."""
