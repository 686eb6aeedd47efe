"""Loading, partitioning, refresh, retention and export of the reporting tables."""
