"""Preparation of training text: deduplication, filtering, mixing, tokenising, packing and sharding of documents.

Every operator takes a DataFrame of documents and returns a DataFrame; :mod:`fareline.llm.queries` applies each
one to a folder's ``documents`` table with production settings. Nothing else in the library imports this package.
"""
