"""Composed jobs over a folder of raw tables.

Each public job takes ``(spark, source)`` - the session and the folder (or
JDBC URL) holding the raw exports - plus keyword parameters with defaults,
and returns a DataFrame.  Jobs that publish tables write them to a
``Warehouse`` under the session's shared folder unless given one.
"""
