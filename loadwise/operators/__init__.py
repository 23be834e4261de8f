"""Generic DataFrame operators: deduplication, calendars, rolling means, runs, quality checks, diffs."""
