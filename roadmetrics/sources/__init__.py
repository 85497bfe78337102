"""Ingestion and export: input tables, paginated API responses, landed CSV files and text exports."""
