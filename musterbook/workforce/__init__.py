"""Current workforce reports: headcounts, composition, profiles and reporting lines."""
