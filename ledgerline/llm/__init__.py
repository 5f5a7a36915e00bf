"""Preparation of language-model training data: formatting, de-duplication, filtering, mixing and sharding.

Every operator takes a ``documents``-like DataFrame and returns a DataFrame. ``queries`` runs each of
them over whole tables with production settings.
"""
