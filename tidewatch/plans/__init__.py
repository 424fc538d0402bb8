"""Analyses and jobs, organized by domain.

Each domain has modules of ``DataFrame -> DataFrame`` transformations, ``jobs`` that read from and write to
given locations, ``queries`` that each compute one result from a data directory, and ``sql``, which holds
the equivalent DuckDB reference queries that the tests compare against.
"""
