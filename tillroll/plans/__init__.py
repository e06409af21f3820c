"""Jobs over a directory of source tables; each returns a DataFrame."""
