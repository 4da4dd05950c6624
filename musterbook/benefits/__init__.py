"""Benefit elections and leave accounts."""
