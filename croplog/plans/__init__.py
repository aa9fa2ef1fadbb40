"""Runnable jobs: each takes a session and a data set folder, reads the tables it needs and returns a DataFrame."""
