SELECT * EXCLUDE (tenure_days) FROM roster
