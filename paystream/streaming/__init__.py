"""Structured Streaming versions of the regional and merchant chains."""
