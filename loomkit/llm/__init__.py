"""Preparation of language-model training data: search, filters, deduplication, packing.

Each module holds one operator: DataFrame in, DataFrame out. ``jobs`` applies
them to the named tables of a data folder. Nothing outside this subpackage
imports it.
"""
