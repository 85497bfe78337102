"""Data quality checks on raw readings: completeness, consistency and the impact of cleaning."""
