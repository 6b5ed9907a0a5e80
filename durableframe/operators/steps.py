"""Steps with per-row error isolation, in Column form.

A step is a value expression plus the failure checks that guard it.  Applying it to a
DataFrame adds one ``outcome`` struct per row -- status, result, error type, attempt -- and a
bad row becomes a FAILED outcome instead of failing the job.  Everything stays inside
Catalyst, so steps fuse with the surrounding projection in one generated stage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"


@dataclass(frozen=True)
class Step:
    """A named step: ``checks`` are ``(fails_when, error_type)`` pairs tested in order; the first
    that holds fails the row with that error type, otherwise the row succeeds with ``value``."""

    name: str
    value: Column
    checks: list = field(default_factory=list)

    def error_type(self) -> Column:
        expr = None
        for fails_when, error_type in self.checks:
            cond = F.coalesce(fails_when, F.lit(True))
            expr = (F.when(cond, F.lit(error_type)) if expr is None
                    else expr.when(cond, F.lit(error_type)))
        return expr if expr is not None else F.lit(None).cast("string")

    def outcome(self, attempt: Column | int = 1) -> Column:
        """The outcome struct of one attempt of this step."""
        err = self.error_type()
        attempt = F.lit(attempt) if isinstance(attempt, int) else attempt
        return F.struct(
            F.when(err.isNull(), F.lit(SUCCEEDED)).otherwise(F.lit(FAILED)).alias("status"),
            F.when(err.isNull(), self.value.cast("string")).alias("result"),
            err.alias("error_type"),
            attempt.cast("int").alias("attempt"))


def apply_step(df: DataFrame, step: Step, out: str = "outcome", attempt: Column | int = 1) -> DataFrame:
    """Add ``out``: the isolated outcome of one attempt of ``step`` on every row."""
    return df.withColumn(out, step.outcome(attempt))


def run_scope(df: DataFrame, steps: list[Step], out: str = "scope") -> DataFrame:
    """Chain ``steps`` in one scope per row: a row stops at its first failing step.

    Adds ``out`` with status, result (the last step's value), error_type, failed_step and
    steps_run.  Later steps of a failed row are not evaluated for it.
    """
    errors = [s.error_type() for s in steps]
    failed_step, error_type, steps_run = None, None, None
    for i, (s, err) in enumerate(zip(steps, errors)):
        failed_step = (F.when(err.isNotNull(), F.lit(s.name)) if failed_step is None
                       else failed_step.when(err.isNotNull(), F.lit(s.name)))
        error_type = (F.when(err.isNotNull(), err) if error_type is None
                      else error_type.when(err.isNotNull(), err))
        steps_run = (F.when(err.isNotNull(), F.lit(i + 1)) if steps_run is None
                     else steps_run.when(err.isNotNull(), F.lit(i + 1)))
    steps_run = steps_run.otherwise(F.lit(len(steps)))
    ok = failed_step.isNull()
    return df.withColumn(out, F.struct(
        F.when(ok, F.lit(SUCCEEDED)).otherwise(F.lit(FAILED)).alias("status"),
        F.when(ok, steps[-1].value.cast("string")).alias("result"),
        error_type.alias("error_type"),
        failed_step.alias("failed_step"),
        steps_run.cast("int").alias("steps_run")))


def with_fallback(outcome: Column, error_types: list[str], fallback: Column) -> Column:
    """Replace FAILED outcomes whose error type is listed by a successful fallback result."""
    use = (outcome["status"] == FAILED) & outcome["error"]["type"].isin(*error_types)
    use = F.coalesce(use, F.lit(False))
    return F.struct(
        F.when(use, F.lit(SUCCEEDED)).otherwise(outcome["status"]).alias("status"),
        F.when(use, fallback).otherwise(outcome["result"]).alias("result"),
        F.when(use, F.lit(None).cast("string")).otherwise(outcome["error"]["type"]).alias("error_type"),
        use.alias("used_fallback"))


def parallel_branches(df: DataFrame, branches: dict, prefix_status: str = "_status") -> DataFrame:
    """Run several named, differently typed branches on every row; one isolated outcome each.

    ``branches`` maps a branch name to its value Column; a null value is a FAILED branch.  Each
    branch adds ``<name>`` (the value) and ``<name>_status``; ``failed_branches`` counts the
    failures.  Branches never affect each other and all of them always run.
    """
    out = df
    for name, value in branches.items():
        out = out.withColumn(name, value).withColumn(
            f"{name}{prefix_status}", F.when(F.col(name).isNull(), F.lit(FAILED)).otherwise(F.lit(SUCCEEDED)))
    failed = sum((F.col(name).isNull().cast("int") for name in branches), F.lit(0))
    return out.withColumn("failed_branches", failed.cast("int"))


def complete_branches(branches: dict[str, Column], min_successful: int | None = None, max_failures: int | None = None) -> Column:
    """Outcomes of parallel branches that stop once a completion policy is met, worked out within each row.

    ``branches`` maps names to conditions that tell whether the branch succeeds; null is a failure.  Branches finish in
    the given order, and the policy is tested before the first and after each one.  Returns a struct with SUCCEEDED,
    FAILED or SKIPPED for every branch, and the ``reason`` why they stopped.
    """
    if min_successful is not None and min_successful > len(branches):
        raise ValueError(f"{min_successful} of {len(branches)} branches cannot succeed")
    won = [F.coalesce(x, F.lit(False)).cast("int") for x in branches.values()]
    reason, labels = F.lit(None).cast("string"), []
    for n in range(len(won) + 1):
        successes = sum(won[:n], F.lit(0))
        met = F.when(successes >= min_successful, "MIN_SUCCESSFUL_REACHED") if min_successful is not None else F.lit(None).cast("string")
        if max_failures is not None:
            met = F.coalesce(met, F.when(n - successes > max_failures, "FAILURE_TOLERANCE_EXCEEDED"))
        reason = F.coalesce(reason, met)
        if n < len(won):
            labels.append(F.when(reason.isNotNull(), "SKIPPED").when(won[n] == 1, SUCCEEDED).otherwise(FAILED))
    return F.struct(*(x.alias(name) for name, x in zip(branches, labels)), F.coalesce(reason, F.lit("ALL_COMPLETED")).alias("reason"))


def apply_callable(df: DataFrame, fn, attempt: int = 1, out: str = "outcome") -> DataFrame:
    """Run arbitrary Python step logic ``fn(row: dict, attempt: int)`` on every row, isolating failures.

    The slow path, for logic that cannot be written as Column expressions: rows travel to Python
    in Arrow batches (``mapInPandas``), each call is wrapped in ``try``/``except``, and an exception
    becomes a FAILED outcome carrying the exception's class name and message instead of failing the
    task.  Prefer :class:`Step` whenever the logic fits in Column expressions.
    """
    from ..session import ship_package

    ship_package(df.sparkSession)
    columns = df.columns
    schema = df.schema.simpleString()[len("struct<"):-1]
    flat = (f"{schema}, _status string, _result string, _error_type string, _error_message string, "
            f"_attempt int")
    return df.mapInPandas(_callable_batches(fn, attempt), flat).select(
        *columns, F.struct(F.col("_status").alias("status"), F.col("_result").alias("result"),
                           F.col("_error_type").alias("error_type"), F.col("_error_message").alias("error_message"),
                           F.col("_attempt").alias("attempt")).alias(out))


def _callable_batches(fn, attempt: int):
    def run(batches):
        for pdf in batches:
            status, result, error_type, message = [], [], [], []
            for row in pdf.to_dict("records"):
                try:
                    value = fn(row, attempt)
                    status.append(SUCCEEDED)
                    result.append(None if value is None else str(value))
                    error_type.append(None)
                    message.append(None)
                except Exception as err:  # each row's failure is its own outcome
                    status.append(FAILED)
                    result.append(None)
                    error_type.append(type(err).__name__)
                    message.append(str(err))
            yield pdf.assign(_status=status, _result=result, _error_type=error_type, _error_message=message,
                             _attempt=attempt)
    return run
