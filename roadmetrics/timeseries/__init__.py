"""Per-block time series: resampling, trailing windows, congestion episodes and recurring patterns.

Readings are aggregated to fixed time intervals before any window function sorts them. Each window
partition therefore has at most one row per interval, so even a block with a third of all readings causes no skew.
"""
