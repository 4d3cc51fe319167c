"""staylens: hotel-review analytics on Spark.

The package cleans raw review exports, builds per-hotel statistics and
rankings, derives text features, trains and evaluates sentiment and rating
models with ``pyspark.ml``, audits logged model runs, and keeps derived tables
current incrementally or as Structured Streaming queries.

Layout:

* ``functions``  - Column expressions (parsing, tags, cities, hashing).
* ``sources``    - Readers and writers for the export, tables, CSV and models.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - Whole jobs of ``(spark, data_dir)`` that read the tables
                   of a data folder and return a result DataFrame.
* ``streaming``  - Structured Streaming versions of the cleaning, summary,
                   counting and scoring jobs.
"""

__version__ = "0.1.0"
