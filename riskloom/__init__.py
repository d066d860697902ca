"""Fraud analytics for e-commerce purchases and card payments, on Apache Spark."""

__version__ = "0.1.0"
