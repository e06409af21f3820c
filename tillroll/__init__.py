"""A retail medallion job and configuration audit built on Spark DataFrames.

Subpackages:
  functions  column expressions: lenient readers of raw text, JSON comparison
  sources    source tables, the customer CSV drop and atomic table publishing
  operators  DataFrame transformations: joins, duplicate checks, gold, audits
  plans      jobs over a source directory that store and return tables
  streaming  incremental versions of the ingestion and routing jobs
"""

__version__ = "0.1.0"
