"""The catalogue's jobs, each a DataFrame plan over the stored tables."""
