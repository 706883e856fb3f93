"""Ingestion and analytics for truck trips, e-commerce orders and product changes, built on PySpark."""

__version__ = "0.2.0"
