"""The jobs, by subject.

In each subpackage, ``queries`` holds the entry points, which take a session and the folder of a
Parquet archive. The modules beside it hold the logic, as functions of DataFrames and tables.
"""
