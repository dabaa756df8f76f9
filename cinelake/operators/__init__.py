"""Generic DataFrame operators: skew-safe dedup, distributed ranking, data tests."""
