"""Integration of processor extracts into the card master, with change tracking and reporting."""
