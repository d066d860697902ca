"""Readers and writers for tables, raw CSV batches and reports."""
