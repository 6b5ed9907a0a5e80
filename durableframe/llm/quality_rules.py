"""Host-level quality rules: judge a host by how many of its documents fail simple rules.

Each document is tested on its own first.  Failures are then counted per host, and every host's failure rate is shrunk
towards the rate of all hosts by a beta prior fitted to them, so a host with few documents is not judged by chance.
Documents of hosts whose shrunk rate is too high are rejected with the host.

Only built-in functions are used.  Texts are read once; the per-document results, a few numbers each, are written to
the checkpoint folder and serve both the host counts and the verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..session import materialize

BREAK = r"[\x20\x09-\x0D]+"
NOT_BREAK = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def document_rules(docs: DataFrame, text_col: str, *keep: Column) -> DataFrame:
    """The columns ``keep`` and the counts of each text; a null text has no words.

    n_words; word_chars: characters in words; n_symbols; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words in 8-word windows that occur twice or more in the text.  Windows are compared by 64-bit
    hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(*keep, text.alias("_text"), F.array_remove(F.split(text, BREAK), "").alias("_words"),
                       F.filter(F.split(text, "\n"), lambda x: x.rlike(NOT_BREAK)).alias("_lines"))
    starts = F.sequence(F.lit(1), F.size("_words") - WINDOW + 1)
    rows = rows.withColumn("_windows", F.when(F.size("_words") >= WINDOW, F.transform(
        starts, lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))))
    # Most texts repeat nothing; only the others sort their windows to find equal neighbours.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twin = lambda x, i: (x["h"].eqNullSafe(F.get("_sorted", i - 1)["h"])
                         | x["h"].eqNullSafe(F.get("_sorted", i + 1)["h"]))
    rows = rows.withColumn("_found", F.sort_array(F.transform(F.filter("_sorted", twin), lambda x: x["i"])))
    covered = F.transform("_found", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_found", i + 1) - at, F.lit(WINDOW))))
    kept = [c for c in rows.columns if not c.startswith("_")]
    return rows.select(
        *kept, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long"))
        .alias("n_repeat_words"))


def host_rates(scored: DataFrame) -> DataFrame:
    """Per host: documents, failures per rule, and the failure rate shrunk by an empirical beta prior."""
    hosts = materialize(scored.filter("host is not null").groupBy("host").agg(
        F.count("*").alias("host_docs"), F.count_if("failed").alias("host_failures"),
        F.count_if("base_failed").alias("host_base_failures"), F.count_if("symbol_failed").alias("host_symbol_failures"),
        F.count_if("line_failed").alias("host_line_failures")), "hosts")
    rate = F.col("host_failures") / F.col("host_docs")
    total = hosts.agg(F.sum("host_failures").alias("k"), F.sum("host_docs").alias("n"), F.count("*").alias("hosts"),
                      F.sum(F.col("host_docs") * rate * rate).alias("squares")).first()
    alpha, beta = 1.0, 1.0
    if total["n"]:
        mean = min(max(total["k"] / total["n"], 1e-6), 1 - 1e-6)
        # Spread of the hosts' rates beyond what chance gives documents of equal hosts.
        chance = mean * (1 - mean) * total["hosts"] / total["n"]
        spread = max(total["squares"] / total["n"] - mean * mean - chance, 1e-6)
        strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 10_000.0)
        alpha, beta = mean * strength, (1 - mean) * strength
    return hosts.withColumn("host_rate", (F.col("host_failures") + alpha) / (F.col("host_docs") + alpha + beta))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          min_words: int = 20, max_repeat_percent: int = 30, max_symbol_share: float = 0.1,
          max_dup_line_share: float = 0.3, max_host_rate: float = 0.5) -> DataFrame:
    """Rule results of every document and whether it is kept.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of them in repeated
    windows.  A document is kept unless it fails these or its host's shrunk failure rate, which also counts too many
    symbols and repeated lines, exceeds ``max_host_rate``.  Documents without a host are judged on their own.  Rows
    with equal ids are judged one by one; other columns of ``docs`` are ignored.
    """
    counts = document_rules(docs, text_col, F.col(id_col).alias("id"), F.col(host_col).alias("host"))
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    scored = materialize(
        counts.withColumn("base_failed", base)
        .withColumn("symbol_failed", F.col("n_symbols") > max_symbol_share * F.col("word_chars"))
        .withColumn("line_failed", F.col("n_dup_lines") > max_dup_line_share * F.greatest(F.lit(10), F.col("n_words") / 10))
        .withColumn("failed", F.expr("base_failed or symbol_failed or line_failed")), "document-rules")
    verdicts = host_rates(scored).select("host", "host_docs", "host_failures", "host_rate")
    kept = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)
    return scored.join(verdicts, "host", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        kept.alias("kept"), "symbol_failed", "line_failed", F.col("host").alias(host_col), "host_docs", "host_failures",
        "host_rate")
