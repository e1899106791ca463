"""quayside: declarative ingestion, data-quality checks and price-book repair on Spark.

Every operator takes and returns DataFrames built from native Spark expressions, so
Catalyst can push filters into scans, prune columns and keep work inside whole-stage
code generation. The caller owns the SparkSession.
"""

__version__ = "0.1.0"
