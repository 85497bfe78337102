"""Report analyses, implemented as transformations of readings or their partial aggregates."""
