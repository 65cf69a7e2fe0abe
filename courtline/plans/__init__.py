"""Job-level plans: each function reads feeds or tables and returns a DataFrame."""
