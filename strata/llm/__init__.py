"""Preparing text for language-model training: filtering, deduplication, mixing and tokenization.

Each module holds one operation on DataFrames; ``jobs`` applies them to a folder of tables.
"""
