"""Data quality checks for source issues that cause the views to drop, duplicate or mislabel people."""
