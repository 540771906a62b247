"""Operators for preparing language-model training data at cluster scale.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables ``documents``, ``embeddings`` and ``pages``.
"""
