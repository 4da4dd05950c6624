"""Workforce analytics on Spark: views, metric views and reports over effective-dated HR tables."""
