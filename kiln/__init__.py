"""kiln: data preparation, model fitting and evaluation jobs on Spark.

Every operator takes and returns DataFrames and is built from Spark SQL
expressions, MLlib estimators or Arrow-batched pandas functions, so the
same code runs on a laptop session and on a large cluster.
"""

__version__ = "0.1.0"
