"""shipshape: move tables between systems with Spark and prove they arrived intact.

The library is a set of DataFrame operators grouped by the stage of a table migration:

* ``sources``   -- reading source tables and deltas, and the versioned store that
                   targets, rejects, load state and run reports are written to.
* ``functions`` -- column expressions shared by many operators: target type text,
                   canonical value text, exact sums, row hashes.
* ``operators`` -- conforming values to a target schema, loads (append, reload,
                   upsert, incremental, watermark window), reconciliation checks,
                   source profiling, catalog and code assessment, and reporting views.
* ``plans``     -- whole jobs composed from the operators, and the ready-made
                   queries that run them over a folder of Parquet tables.
* ``streaming`` -- the incremental load as a checkpointed Structured Streaming query.
"""

__version__ = "0.1.0"
