"""Readers: stored tables, the delimited delta feed, debt archives and the landing listing."""
