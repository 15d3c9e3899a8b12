"""Predefined queries over a directory of Parquet tables.

Every query is a function ``(spark, sf_dir) -> DataFrame``, where ``sf_dir`` contains the tables
declared in ``fleetlog.sources.schemas``. The directory is treated as read-only; a query that needs
its own table creates it in the session's scratch space.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used as a test reference.
"""
