"""Reusable DataFrame operators for the jobs. All of them stay parallel under heavy key skew."""
