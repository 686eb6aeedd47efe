"""Data quality checks, cleaning and diagnostics for the raw transaction feed and the other sources."""
