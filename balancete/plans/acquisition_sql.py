"""Reference SQL for the `acquisition` queries that need neither HTML nor ZIP parsing."""

FILE_YEAR = r"""
SELECT file_url, regexp_extract(file_url, '[^/]*$') AS file_name,
    TRY_CAST(regexp_extract(file_name, '^[1-4]T([0-9]{4})\.', 1) AS INTEGER) AS source_year,
    TRY_CAST(regexp_extract(file_name, '^([1-4])T[0-9]{4}\.', 1) AS INTEGER) AS source_quarter
FROM downloads"""

PREVIOUS_YEARS = f"SELECT * FROM ({FILE_YEAR}) WHERE source_year IN (2024, 2025)"
