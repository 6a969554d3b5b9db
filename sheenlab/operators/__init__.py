"""DataFrame operators: each takes and returns DataFrames and chains with ``DataFrame.transform``."""
