"""Structured Streaming jobs over landing folders of feed files and vendor bar files."""
