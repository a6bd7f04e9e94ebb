"""Derived tables that are updated incrementally and can recover from interruption at any point.

Batch and streaming jobs share the same classes: a late file and a micro-batch are both deliveries.
"""
