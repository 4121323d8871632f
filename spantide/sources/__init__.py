"""Readers of ingest envelopes, export logs and trace documents, validation, and
the table and file sinks."""
