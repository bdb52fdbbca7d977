"""Runnable queries and jobs. Each takes a session and a source and returns a DataFrame.

Jobs that write take a ``store`` directory. If it is omitted, they perform a dry run in a temporary
directory that is removed when the Spark application exits. Each module has a matching ``*_sql``
module with equivalent DuckDB queries, used as a reference in tests.
"""
