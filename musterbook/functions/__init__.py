"""Row-level expressions for labels, derived fields, percentages, month arithmetic and text processing."""
