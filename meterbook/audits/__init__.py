"""Data quality audits that explain which rows staging rejects or accepts, and why."""
