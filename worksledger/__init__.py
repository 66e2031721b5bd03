"""Ingest, clean, load and analyse a register of public-works contracts with Apache Spark."""

__version__ = "0.1.0"
