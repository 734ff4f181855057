"""Runnable queries: each takes a session and the folder of raw tables and returns a DataFrame.

Where a query's result can be stated in SQL, the module also holds that SQL (DuckDB dialect,
over the raw tables as views) as an independent statement of what the query returns.
"""
