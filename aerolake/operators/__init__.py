"""Table-in, table-out jobs: cleaning, ranges, marts, dimensions, pivots, checks, reports."""
