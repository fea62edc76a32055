"""Preparing training text: tokens, duplicates, leaks, secrets, quality and source mixing.

Each module holds one operator on DataFrames; ``queries`` applies them to the
``documents``, ``embeddings`` and ``conversations`` tables of a folder.
"""
