"""Live tables kept by streaming aggregations: operations and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions import action_status
from ..operators import history as H

CHANGE_COLUMNS = ["seq", "execution_id", "op_id", "run_id", "ts", "status", "previous_status"]


def operation_state(history_stream: DataFrame) -> DataFrame:
    """Live operation table from a history stream: the batch fold as an update-mode aggregation.

    The fold uses only max_by / min_by / max, which repeated copies and arrival order cannot
    change, so no de-duplication state is needed and no event is dropped for arriving late.
    The state holds one row per operation ever seen (use the RocksDB state store at scale).
    """
    return H.fold_operations(history_stream)


def change_feed(updates_stream: DataFrame) -> DataFrame:
    """Status changes per operation from an update stream in any order, with repeats.

    The state holds the distinct updates of each operation (bounded by the operation's attempts).  When updates arrive,
    the operation's whole change list is worked out in seq order and emitted again; the current feed is the latest
    emitted list of each operation.
    """
    update = F.struct("seq", "run_id", "ts", action_status(F.col("action")).alias("status"))
    kept = updates_stream.groupBy("execution_id", "op_id").agg(F.sort_array(F.collect_set(update)).alias("updates"))
    before = F.transform("updates", lambda x, i: F.struct(
        *(x[c].alias(c) for c in ("seq", "run_id", "ts", "status")), F.get("updates", i - 1)["status"].alias("previous_status")))
    changed = F.filter(before, lambda x, i: (i == 0) | ~x["status"].eqNullSafe(x["previous_status"]))
    return kept.select("execution_id", "op_id", F.inline(changed)).select(*CHANGE_COLUMNS)
