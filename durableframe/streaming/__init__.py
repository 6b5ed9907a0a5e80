"""Structured Streaming twins of the batch jobs.

Each stream writes through :func:`common.changelog_sink`: every micro-batch's rows land in a
partition named by the micro-batch id, written with dynamic partition overwrite, so a replayed
micro-batch rewrites exactly its own partition.  The current table is the latest row (or
latest row set) per key over the changelog.  State lives in the checkpoint folder, so a
stopped query restarts where it left off.
"""
