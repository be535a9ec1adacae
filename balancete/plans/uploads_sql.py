"""SQL equivalent of the `uploads` query that doesn't parse file contents."""

DISCOVER_FILES = """
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name,
    octet_length(file_bytes) AS n_bytes
FROM staged_files
WHERE ends_with(file_name, '.csv') AND file_name <> 'Relatorio_Operadoras_Ativas.csv'"""
