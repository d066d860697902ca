"""Feature encoding, and training, persistence, scoring and explanation of fraud models."""
