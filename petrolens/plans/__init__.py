"""End-to-end jobs: each reads a data folder and returns its result table."""
