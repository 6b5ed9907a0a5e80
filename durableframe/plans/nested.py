"""Nested maps and parallel checks over orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.completion import CompletionRule
from ..operators.items import DEFAULT_CHUNK
from ..operators.nested import MapLevel, walk_nested
from ..operators.steps import complete_branches
from ..sources.tables import read_table
from .batches import prepare_lines


def nested_order_maps(spark: SparkSession, folder: str, customer_share: float = 0.2, order_share: float = 0.5,
                      returned_lines: int = 1, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Walk the customers of every nation, their orders, and the orders' lines as maps inside maps.

    An order fails when it has more than ``returned_lines`` returned lines, a customer when more than ``order_share`` of
    the orders fail, a nation when more than ``customer_share`` of its customers do.  One row per map that starts.
    """
    share = lambda part: CompletionRule(failure_limit=lambda total: F.floor(total.cast("double") * F.lit(part)).cast("long"))
    table = lambda name, key, parent: read_table(spark, folder, name).select(F.col(key).cast("long").alias("id"), parent.cast("long").alias("parent"))
    levels = [MapLevel("nation", table("nation", "n_nationkey", F.lit(None)), share(customer_share)),
              MapLevel("customer", table("customer", "c_custkey", F.col("c_nationkey")), share(order_share)),
              MapLevel("order", table("orders", "o_orderkey", F.col("o_custkey")),
                       CompletionRule(failure_limit=lambda _: F.lit(returned_lines).cast("long")))]
    lines = prepare_lines(spark, folder, chunk_size).withColumnRenamed("batch_id", "id")
    return walk_nested(levels, lines)


def check_orders(spark: SparkSession, folder: str, min_successful: int = 3, max_failures: int = 1) -> DataFrame:
    """Check every order in four parallel branches, and skip those that are no longer needed.

    ``balance``: the customer is not in debt; ``returns``: at most one line was returned; ``status``: the order is
    finished; ``lines``: the order has lines.
    """
    lines = read_table(spark, folder, "lineitem").groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("l_returnflag") == "R").alias("returned"))
    customers = read_table(spark, folder, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_acctbal")
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey", "o_orderstatus") \
        .join(customers, "o_custkey", "left").join(lines, "o_orderkey", "left")
    balance = F.col("c_acctbal").cast("double")
    done = complete_branches({
        "balance": (balance >= 0) & ~F.isnan(balance), "returns": F.coalesce("returned", F.lit(0)) <= 1,
        "status": F.col("o_orderstatus") == "F", "lines": F.col("n") > 0}, min_successful, max_failures)
    return orders.select("o_orderkey", done.alias("done")).select("o_orderkey", "done.*")


# DuckDB SQL stating the same result.
CHECK_ORDERS_SQL = """
with l as (select l_orderkey k, count(*) n, count(*) filter (where l_returnflag = 'R') r from lineitem group by all),
b as (select o_orderkey, [coalesce(c_acctbal >= 0 and not isnan(c_acctbal::double), false), coalesce(r, 0) <= 1,
                          coalesce(o_orderstatus = 'F', false), coalesce(n > 0, false)] ok
      from orders left join customer on c_custkey = o_custkey left join l on k = o_orderkey),
s as (select *, list_filter(range(1, 5), lambda i: len(list_filter(ok[1:i], lambda x: x)) >= 3
                                                   or len(list_filter(ok[1:i], lambda x: not x)) > 1)[1] stop from b)
select o_orderkey, case when ok[1] then 'SUCCEEDED' else 'FAILED' end balance, case when ok[2] then 'SUCCEEDED' else 'FAILED' end returns,
  case when stop < 3 then 'SKIPPED' when ok[3] then 'SUCCEEDED' else 'FAILED' end status,
  case when stop < 4 then 'SKIPPED' when ok[4] then 'SUCCEEDED' else 'FAILED' end "lines",
  case when len(list_filter(ok[1:stop], lambda x: x)) >= 3 then 'MIN_SUCCESSFUL_REACHED' else 'FAILURE_TOLERANCE_EXCEEDED' end reason
from s
"""
