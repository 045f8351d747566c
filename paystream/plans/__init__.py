"""End-to-end jobs: each reads the tables from a folder, runs a chain of
operators and returns its result as a DataFrame."""
