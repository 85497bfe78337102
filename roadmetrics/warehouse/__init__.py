"""Warehouse layers: the day-partitioned detail table, the marts, and their load and maintenance operations."""
