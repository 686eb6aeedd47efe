"""Ingestion of raw CSV feed deliveries: parsing with per-file headers, validation and loading."""
