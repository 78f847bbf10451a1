"""Operators of a training-data pipeline: filtering, near-duplicates, sharding, decontamination,
surrogates for personal data, URL rules, web archives, tokenizing, toxicity and token files.

Each module holds one operator with its own interface; ``queries`` applies them to the tables
of a folder. Nothing outside this package imports it.
"""
