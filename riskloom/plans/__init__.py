"""End-to-end jobs for data preparation, modelling, model explanation and related experiments."""
