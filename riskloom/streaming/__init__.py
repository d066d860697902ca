"""Incremental updates to tables, alerts and models from batch and streaming sources."""
