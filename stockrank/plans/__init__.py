"""Complete jobs: each reads tables from a data folder and returns a DataFrame."""
