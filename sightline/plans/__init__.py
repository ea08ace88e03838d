"""Queries over a folder of tables, file-to-file jobs and the ingest store."""
