"""Structured Streaming jobs for the live feed and the landing folder.

Readings can arrive weeks late and must not be lost, so no job uses a watermark to drop late data.
History is stored in day-partitioned tables instead of an unbounded state store, and each
micro-batch reads only the affected hours and writes only changed rows. All writes are
idempotent, so results do not depend on arrival order, batching or restarts.
"""
