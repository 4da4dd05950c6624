"""Data I/O: discovering and reading the HR tables, loading extracts, and managing the target schema."""
