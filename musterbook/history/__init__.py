"""Point-in-time snapshots and change reports built from the effective-dated job history."""
