"""DataFrame operators, grouped by pipeline. Each takes and returns DataFrames."""
