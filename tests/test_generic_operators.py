"""Generic operators: index-addressed map items and retry blocks."""

from pyspark.sql import functions as F
from durableframe.operators.retry import RetryPolicy, retry_block
from durableframe.session import scratch_path


def test_retry_block_reruns_whole_block(spark):
    # Made-up rows: row k fails its second step until attempt k.
    rows = spark.createDataFrame([(k,) for k in range(1, 5)], "k int")

    def block(df):
        step1 = F.col("k") * 10
        ok = F.col("attempt") >= F.col("k")
        return df.withColumn("outcome", F.struct(
            F.when(ok, F.lit("SUCCEEDED")).otherwise(F.lit("FAILED")).alias("status"),
            F.when(ok, (step1 + F.col("attempt")).cast("string")).alias("result"),
            F.when(~ok, F.lit("Transient")).alias("error_type")))

    policy = RetryPolicy(max_attempts=3, initial=0, rate=2, cap=60, jitter="NONE")
    out = retry_block(spark, rows, F.col("k").cast("string"), block, policy, scratch_path(spark, "block"))
    got = {r.k: (r.outcome.status, r.attempts, r.total_backoff_s) for r in out.collect()}
    assert got == {1: ("SUCCEEDED", 1, 0), 2: ("SUCCEEDED", 2, 1), 3: ("SUCCEEDED", 3, 2), 4: ("FAILED", 3, 2)}
