"""The callable step form isolates Python exceptions and agrees with the Column form."""

import json
import sys

from pyspark import cloudpickle

from durableframe.operators.steps import apply_callable
from durableframe.plans import steps


# Functions of this module travel to the Python workers by value, as a user's own code would.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class InvalidItem(Exception):
    pass


def reserve(row, attempt):
    """Python twin of the reservation step: sku string and integral qty above zero."""
    try:
        item = json.loads(row["item"])
    except (TypeError, ValueError) as err:
        raise InvalidItem("not JSON") from err
    if not isinstance(item, dict):
        raise InvalidItem("not an object")
    sku, qty = item.get("sku"), item.get("qty")
    if not isinstance(sku, str) or isinstance(qty, bool) or not isinstance(qty, int) or qty <= 0:
        raise InvalidItem("bad sku or qty")
    return f"{sku}:{qty}"


def test_callable_form_agrees_with_column_form(spark, small):
    items = spark.read.parquet(f"{small}/work_items.parquet").dropDuplicates(["batch_id", "idx"])
    called = apply_callable(items.select("batch_id", "idx", "item"), reserve)
    got = {(r.batch_id, r.idx): (r.outcome.status, r.outcome.result, r.outcome.error_type)
           for r in called.collect()}
    want = {(r.batch_id, r.idx): (r.status, r.result, r.error_type) for r in steps.step_parse_items(spark, small).collect()}
    assert got == want


def test_callable_isolates_exceptions(spark):
    # Rows made up for the test: one raises a ZeroDivisionError, one returns None.
    df = spark.createDataFrame([(1, 2), (2, 0), (3, None)], "k int, d int")
    out = apply_callable(df, lambda row, attempt: None if row["d"] is None or row["d"] != row["d"] else 10 // row["d"],
                         attempt=3)
    got = {r.k: (r.outcome.status, r.outcome.result, r.outcome.error_type, r.outcome.attempt) for r in out.collect()}
    assert got == {1: ("SUCCEEDED", "5", None, 3), 2: ("FAILED", None, "ZeroDivisionError", 3),
                   3: ("SUCCEEDED", None, None, 3)}
