"""Metric views: named dimensions and measures that every report computes the same way."""
