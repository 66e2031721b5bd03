"""Readers and writers for input tables, published documents and warehouse layers."""
