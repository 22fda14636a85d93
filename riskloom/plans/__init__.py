"""Report and load jobs: each reads the stored tables and returns a DataFrame."""
