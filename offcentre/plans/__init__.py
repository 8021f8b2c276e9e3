"""Predefined jobs over a directory of flower-measurement tables. Each takes ``(spark, data_dir)``.

Unless documented otherwise, jobs use the four unscaled measurements as features, drop rows with a null,
NaN or infinite measurement, and do not deduplicate. Jobs that write output take an ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with DuckDB reference queries that tests use to check exact results.
"""

# Default models from the model catalogue.
KMEANS_MODEL = "kmeans_5"
BISECTING_MODEL = "bisecting_6"
BOTH_MODELS = (KMEANS_MODEL, BISECTING_MODEL)

# Default number of standard deviations above the mean for statistical thresholds.
N_SIGMAS = 2.0
