"""End-to-end jobs: each reads the raw feeds below a path and returns its result."""
