"""loomkit: DataFrame jobs for text, keyed tables and streams on Apache Spark.

Subpackages:

- ``functions``: column expressions (tokenizers, line splitting, parsing).
- ``operators``: reusable ``DataFrame -> DataFrame`` operators (counts,
  keyed aggregates, joins, ordered slices, sampling, sketches, user hooks).
- ``sources``: table, file, CSV, SequenceFile and JDBC readers and writers.
- ``plans``: end-to-end jobs binding operators to named tables.
- ``streaming``: Structured Streaming sources and jobs.
"""

__version__ = "0.1.0"
