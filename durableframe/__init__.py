"""durableframe: fault-tolerant record processing and workflow-history analytics on Spark.

The package turns the records of durable workflow runs -- batches of items, an append-only
checkpoint ledger, exported history events, callback signals, lifecycle hooks and logs -- into
state, report, trace and drift tables with ordinary DataFrame and Structured Streaming jobs.

Layout:

* ``sources``   -- readers and writers of the raw tables (fixed schemas, dedup, quarantine).
* ``functions`` -- Column helpers shared by jobs (status maps, hashing, backoff, JSON kinds).
* ``operators`` -- DataFrame -> DataFrame operators (completion walk, folds, joins, windows).
* ``plans``     -- named jobs that read a folder of tables and return or write result tables.
* ``streaming`` -- Structured Streaming twins of the batch jobs.
"""

__version__ = "0.1.0"
