"""Readers and writers for input tables, catalog tables, JSON records, deliveries and models."""
