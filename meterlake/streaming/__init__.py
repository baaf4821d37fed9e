"""Structured Streaming forms of the ingest, scoring and alert jobs.

Every job reads a table folder as a file stream, keeps its progress in a
checkpoint folder, and writes outputs that are safe to re-run: a micro-batch
that is retried after a failure rewrites exactly the files of that batch.
"""
