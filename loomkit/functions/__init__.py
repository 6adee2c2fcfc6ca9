"""Column expressions: line splitting, tokenizers, hashtags and parsing.

Each function returns a ``Column`` built from Spark SQL functions, usable in
batch and streaming plans alike and evaluated inside whole-stage codegen.
"""
