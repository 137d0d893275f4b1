"""featuresynth: user-activity feature tables, synthetic look-alike data and PII redaction on Spark.

The package turns raw, delivered-as-text user and session lines into typed, keyed tables,
rolls activity up into per-user features, fits a tree-shaped generative model to any flat
table and samples look-alike rows from it, and finds and redacts personal data. Every step is
a DataFrame transformation, so it runs unchanged from a laptop to a large cluster.

Layout:

- ``functions``: column expressions (text typing, rounding, JSON fields, keys, uniforms).
- ``sources``: readers and writers (typed CSV, zipped CSV, JDBC, SQL files, run-keyed publish).
- ``operators``: table operators (integrity checks, features, sketches, redaction, synthesis).
- ``plans``: multi-step jobs with side effects (seed load, exports, synthesis and redaction runs).
- ``streaming``: Structured Streaming versions of the load, feature, redaction and log jobs.
- ``jobs``: one function per named query, each taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
