"""Readers: stored tables, raw page versions to typed items, the paged feed source."""
