"""Customer and card behaviour models for detecting incorrect labels and anomalous transactions."""
