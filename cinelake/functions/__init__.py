"""Column functions: strict JSON typing, strict dates, text cuts, rounded shares."""
