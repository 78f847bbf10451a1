"""starfold: dirty retail-order extracts to a reconciled star schema, on Spark.

Sub-packages: ``functions`` (column expressions), ``sources`` (declared schemas
and readers), ``operators`` (dedupe, routing, checks, profiles, sketches),
``warehouse`` (the star schema on Parquet folders), ``plans`` (the retail
pipeline, whole runs, reports and the query catalog) and ``streaming``.
"""
