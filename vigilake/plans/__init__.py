"""Predefined queries over a directory of exported tables, each a function of `(spark, data_dir)`.

Queries are grouped by area. Those that write tables or run streams use a scratch lakehouse and return the
resulting table contents. Queries that can be expressed in plain SQL have a SQL file of the same name
alongside them; see `vigilake.plans.statements`.
"""
