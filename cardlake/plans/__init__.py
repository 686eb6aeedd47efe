"""Batch pipelines that orchestrate the other packages in a single run."""
