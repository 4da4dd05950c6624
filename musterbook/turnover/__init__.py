"""Monthly headcount and turnover reports, and attrition prediction."""
