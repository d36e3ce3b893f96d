"""Ready-made jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the twelve input tables.  Jobs that write layers or CDM
targets do so in a fresh folder below ``spark.checkpoint.dir``.
"""
