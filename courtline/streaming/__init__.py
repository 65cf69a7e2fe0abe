"""Structured Streaming jobs over the play-by-play feed."""
