"""Ingestion jobs that load monthly trip files into the lake, the warehouse or a database."""
