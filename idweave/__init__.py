"""idweave: identity resolution and incremental table maintenance on Spark.

The package turns a change log of person-to-source identity links into a
crosswalk of unambiguous identifiers, keeps a caregiver status table and a
disability rating table current with upserts, records every run in a ledger,
and answers reconciliation, validation and changed-since questions.

Every public function maps DataFrames to DataFrames (or writes snapshots
through :mod:`idweave.sources.store`); the work runs as Spark joins,
aggregations, windows and Structured Streaming queries.

Layout
------
``sources``    readers, declared schemas, the landing-file manifest, the
               snapshot + ledger table store
``functions``  column expressions (id forms, eligibility, padding, casts)
``operators``  reusable relational operators (newest versions, upserts,
               slot merges, bag comparison, NULL-aware anti joins, graphs)
``plans``      the jobs and reports built from those operators
``streaming``  file-stream variants of the incremental jobs
``queries``    ready-made entry points taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
