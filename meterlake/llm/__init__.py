"""Preparing text for language-model training: tokens, archives, filters, deduplication, packing and search.

Every module holds one operator with its own interface; ``jobs`` applies them to a folder of tables.
"""
