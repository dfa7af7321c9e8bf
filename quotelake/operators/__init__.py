"""DataFrame operators: history, indicators, dimensions, facts, analytics,
patterns, correlation and profiling."""
