"""The daily refresh as a Structured Streaming job over the landing tables."""
