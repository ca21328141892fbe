"""Jobs over whole tables, one module per data domain.

Each job takes a session and the folder holding the input tables and returns
a DataFrame.  Modules also hold reference SQL for the jobs whose result can
be stated in SQL; the tests run it in DuckDB and compare.
"""
