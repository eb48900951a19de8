"""Starmill: a sales warehouse on Spark, from CRM and ERP extracts to a star schema and reports."""

__version__ = "0.1.0"
