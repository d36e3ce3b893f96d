"""Convert FDA adverse event reports (FAERS) into OMOP CDM tables with Spark.

The package is organised by stage:

* ``sources``   reading the twelve input tables and writing layers;
* ``functions`` per-row cleaning rules and code maps as built-in column expressions;
* ``operators`` reusable relational building blocks (survivor filter, latest row
  per key, lookups, dense ids, skew-safe many-to-many joins);
* ``plans``     standardize, transform, link, load and convert, plus analytics;
* ``streaming`` Structured Streaming ingestion of demographic reports;
* ``jobs``      ready-made jobs taking ``(spark, source_dir)``.
"""

from pharmacdm.options import Options

__all__ = ["Options"]
