"""Predefined queries over a directory of plant tables.

Each query is a function of ``(spark, data_dir)``; ``millwright.sources.plant`` describes the tables.
Queries that can be expressed in plain SQL have a DuckDB reference query as their specification,
and the tests check that both return the same result.
"""
