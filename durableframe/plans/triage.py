"""Service-error triage: retryable or fatal by the first matching rule, and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_table

#: Error codes of the key-management service that no retry can fix.
KEY_MANAGEMENT_CODES = ["KMSAccessDeniedException", "KMSDisabledException", "KMSInvalidStateException",
                        "KMSNotFoundException"]
#: A client error that is retryable: the checkpoint token was stale.
INVALID_TOKEN_CODE = "InvalidParameterValueException"
INVALID_TOKEN_PREFIX = "Invalid Checkpoint Token"


def triage(status_code: Column, error_code: Column, message: Column) -> Column:
    """Struct (rule, retry_class) of the first matching default rule; null text never matches."""
    client = (status_code >= 400) & (status_code <= 499) & (status_code != 429)
    kms = F.coalesce(error_code.isin(*KEY_MANAGEMENT_CODES), F.lit(False))
    token = F.coalesce(client & (error_code == INVALID_TOKEN_CODE) & message.startswith(INVALID_TOKEN_PREFIX),
                       F.lit(False))
    client = F.coalesce(client, F.lit(False))
    rule = (F.when(kms, F.lit("key_management")).when(token, F.lit("invalid_token"))
            .when(client, F.lit("client_error")).otherwise(F.lit("default")))
    retry_class = F.when(rule.isin("key_management", "client_error"), F.lit("FATAL")).otherwise(F.lit("RETRYABLE"))
    return F.struct(rule.alias("rule"), retry_class.alias("retry_class"))


def triage_api_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every service error labelled RETRYABLE or FATAL with the rule that decided it."""
    e = read_table(spark, folder, "api_errors")
    t = triage(F.col("status_code"), F.col("error_code"), F.col("message"))
    return e.select("error_id", "execution_id", "status_code", "error_code", t["retry_class"].alias("retry_class"),
                    t["rule"].alias("rule"))


def first_rule(errors: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule of each error under a caller's rule table: (error_id, execution_id, retry_class, rule_id).

    A rule's conditions all have to hold, unset ones aside; the lowest priority decides, then the lowest rule_id.
    Errors without a rule are RETRYABLE.  Rules are gathered by the call and error code that they ask for, each
    either set or unset, and every error looks at its four groups in place.
    """
    rule = F.struct("priority", "rule_id", "retry_class", "status_from", "status_to", "message_prefix")
    gathered = F.sort_array(F.collect_list(rule))
    holds = lambda unset, test: unset.isNull() | F.coalesce(test, F.lit(False))
    match = lambda r: (holds(r["status_from"], F.col("status_code") >= r["status_from"])
                       & holds(r["status_to"], F.col("status_code") <= r["status_to"])
                       & holds(r["message_prefix"], F.col("message").startswith(r["message_prefix"])))
    rules, found = rules.filter("rule_id is not null"), []
    for keys in ([], ["api"], ["error_code"], ["api", "error_code"]):
        group = rules
        for column in ("api", "error_code"):
            group = group.filter(F.col(column).isNotNull() if column in keys else F.col(column).isNull())
        group = group.groupBy(*keys).agg(gathered.alias(f"rules{len(found)}"))
        errors = errors.join(group, keys, "left") if keys else errors.crossJoin(group)
        found.append(F.get(F.filter(f"rules{len(found)}", match), F.lit(0)))
    return errors.select("error_id", "execution_id", F.least(*found).alias("rule")).select(
        "error_id", "execution_id", F.coalesce("rule.retry_class", F.lit("RETRYABLE")).alias("retry_class"), "rule.rule_id")


def triage_with_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every service error labelled by the first matching rule of the caller's rule table."""
    return first_rule(read_table(spark, folder, "api_errors"), read_table(spark, folder, "error_rules"))


def api_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Service errors counted by call, error code and triage class."""
    e = read_table(spark, folder, "api_errors")
    t = triage(F.col("status_code"), F.col("error_code"), F.col("message"))
    return e.withColumn("retry_class", t["retry_class"]).groupBy("api", "error_code", "retry_class").agg(
        F.count(F.lit(1)).alias("errors"), F.countDistinct("execution_id").alias("executions"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


# DuckDB SQL stating the same results over the raw tables, used as an independent check.
_TRIAGED = """with t as (select *,
  case when error_code in ('KMSAccessDeniedException', 'KMSDisabledException', 'KMSInvalidStateException',
                           'KMSNotFoundException') then 'key_management'
       when status_code between 400 and 499 and status_code <> 429 and error_code = 'InvalidParameterValueException'
            and starts_with(message, 'Invalid Checkpoint Token') then 'invalid_token'
       when status_code between 400 and 499 and status_code <> 429 then 'client_error'
       else 'default' end rule from api_errors)"""

TRIAGE_API_ERRORS_SQL = _TRIAGED + """
select error_id, execution_id, status_code, error_code,
  case when rule in ('key_management', 'client_error') then 'FATAL' else 'RETRYABLE' end retry_class, rule from t
"""

API_ERROR_SUMMARY_SQL = _TRIAGED + """
select api, error_code, case when rule in ('key_management', 'client_error') then 'FATAL' else 'RETRYABLE' end
  retry_class, count(*) errors, count(distinct execution_id) executions, min(ts) first_ts, max(ts) last_ts
from t group by all
"""

TRIAGE_WITH_RULES_SQL = """
select e.error_id, e.execution_id,
  coalesce(first(r.retry_class order by r.priority, r.rule_id) filter (r.rule_id is not null), 'RETRYABLE') retry_class,
  first(r.rule_id order by r.priority, r.rule_id) filter (r.rule_id is not null) rule_id
from api_errors e left join error_rules r on (r.api is null or r.api = e.api)
  and (r.error_code is null or r.error_code = e.error_code) and (r.status_from is null or e.status_code >= r.status_from)
  and (r.status_to is null or e.status_code <= r.status_to)
  and (r.message_prefix is null or starts_with(e.message, r.message_prefix))
group by e.error_id, e.execution_id
"""
