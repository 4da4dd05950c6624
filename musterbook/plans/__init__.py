"""Denormalized views over the HR tables, and the setup jobs that publish them."""
