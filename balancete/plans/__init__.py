"""Predefined queries over a data directory. Each maps ``(spark, data_dir)`` to a DataFrame.

Queries never modify the directory. Those that run a write job use a new scratch database, seeded
with a copy of the stored tables if the job needs them, and return the data written there.

Each module ``x`` has a companion ``x_sql`` with independent implementations in DuckDB SQL.
"""
