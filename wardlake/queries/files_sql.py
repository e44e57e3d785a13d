"""DuckDB reference query for the only result in :mod:`wardlake.queries.files` that its SQL can express."""

FILE_CHECKSUMS = """
SELECT file_id, source, file_name AS file, url, octet_length(content) AS n_bytes,
       sha256(content) AS sha256
FROM landed_files WHERE content IS NOT NULL
"""
