"""Data sources and storage: landing zone, CSV feeds and warehouse."""
