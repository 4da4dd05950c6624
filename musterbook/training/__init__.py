"""Reports on required training compliance, training gaps and course reach."""
