"""Reusable ``DataFrame -> DataFrame`` operators.

Counting and keyed aggregation (``text``, ``keyed``), ordered groups
(``buckets``, ``ordering``), sampling, bounded-memory sketches, observed side
sums (``metrics``) and hooks for user Python code (``hooks``).
"""
