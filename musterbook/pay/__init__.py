"""Compensation, labor cost, pay equity and pay change analytics."""
