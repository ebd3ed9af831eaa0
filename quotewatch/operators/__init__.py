"""DataFrame -> DataFrame operators: validation, bars, ranges, lookups, reports."""
