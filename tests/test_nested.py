"""Maps inside maps, and recorded map runs, against plain recursive models."""

import hashlib
import random
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F
from durableframe.plans import incremental, nested
from durableframe.session import scratch_path


def run(node, depth, rules, out):
    """Run one map in order and return whether it failed; a node is (id, items), and a leaf's items are booleans."""
    name, needed, limit = rules[depth]
    key, items = node
    total, won, lost, inner = len(items), 0, 0, []
    reason = "MIN_SUCCESSFUL_REACHED" if needed == 0 else None
    for item in items:
        if reason:
            break
        failed = not item if isinstance(item, bool) else run(item, depth + 1, rules, inner)
        won, lost = won + (not failed), lost + failed
        reason = "MIN_SUCCESSFUL_REACHED" if won == needed else "FAILURE_TOLERANCE_EXCEEDED" if lost > limit(total) else None
    out += [(name, key, total, won, lost, total - won - lost, reason or "ALL_COMPLETED"), *inner]
    return reason == "FAILURE_TOLERANCE_EXCEEDED"


def test_nested_orders_match_a_recursive_model(spark, small):
    read = lambda sql: duckdb.sql(sql.replace("@", small)).fetchall()
    lines, orders, customers = defaultdict(list), defaultdict(list), defaultdict(list)
    order = ", ".join(f"{c} nulls last" for c in ("l_linenumber", "l_partkey", "l_suppkey", "l_shipdate", "l_returnflag"))
    for key, flag in read(f"select l_orderkey, l_returnflag from '@/lineitem.parquet' order by {order}"):
        lines[key].append(flag != "R")
    for key, customer in read("select o_orderkey, o_custkey from '@/orders.parquet' order by 1"):
        orders[customer].append((key, lines[key]))
    for key, nation in read("select c_custkey, c_nationkey from '@/customer.parquet' order by 1"):
        customers[nation].append((key, orders[key]))
    rules, want = [("nation", None, lambda n: int(n * 0.2)), ("customer", None, lambda n: int(n * 0.5)), ("order", None, lambda n: 1)], []
    for (key,) in read("select n_nationkey from '@/nation.parquet'"):
        run((key, customers[key]), 0, rules, want)
    assert Counter(map(tuple, nested.nested_order_maps(spark, small).collect())) == Counter(want)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_recorded_maps_have_stable_ids_and_a_rerun_adds_none(spark, small):
    ledger = scratch_path(spark, "ledger")
    rows = incremental.record_map_ledger(spark, small, ledger, "first").collect()
    assert Counter(map(tuple, incremental.record_map_ledger(spark, small, ledger, "again").collect())) == Counter(map(tuple, rows))
    known = {(r.execution_id, r.op_id): r for r in rows if not r.flat}
    assert len(known) == sum(not r.flat for r in rows)
    children = defaultdict(set)
    for r in known.values():
        if r.sub_type != "Map":
            children[r.execution_id, r.parent_id].add(r.op_id)
            assert (r.execution_id, r.parent_id) in known
    for (_, parent), ids in children.items():
        assert ids == {digest(f"{parent}-{n}") for n in range(1, len(ids) + 1)}
    flat = {(r.execution_id, r.op_id): r for r in rows if r.flat}
    assert {k for k, r in known.items() if r.sub_type != "MapIteration"} == set(flat)
    for (execution, op), r in flat.items():
        if r.sub_type == "Step":
            assert r.parent_id == known[execution, known[execution, op].parent_id].parent_id
            assert r.status == known[execution, op].status


def test_a_repeated_run_changes_nothing_and_new_items_run_later(spark, small):
    ledger, days = scratch_path(spark, "items"), incremental.RUN_DAYS
    first = incremental.process_new_items(spark, small, ledger, days[:3]).collect()
    assert Counter(map(tuple, incremental.process_new_items(spark, small, ledger, days[1:3]).collect())) == Counter(map(tuple, first))
    runs = spark.read.parquet(ledger)
    final = runs.filter("status = 'SUCCEEDED'").select("batch_id", "idx", F.col("ran_at").alias("done_at"))
    assert runs.join(final, ["batch_id", "idx"]).filter("ran_at > done_at").count() == 0
