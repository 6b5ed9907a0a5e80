"""Format conversations as training text that parses back to exactly the same turns.

A turn is written as ``<turn>role``, a line break, its text and ``</turn>`` with another line break.  A conversation is
first rendered as it is and parsed again.  If the parser does not return the source turns, control strings inside the
texts are escaped by a backslash and the result is parsed once more, so text only changes where it must.  The parser
always removes one backslash from an escaped control string.

Only built-in functions are used.  A conversation is one output value, so its turns meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

OPEN, CLOSE = "<turn>", "</turn>"


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, escaped or not."""
    return F.regexp_replace(text, r"<(\\*/?turn>)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Take one backslash out of every escaped control string."""
    return F.regexp_replace(text, r"<\\(\\*/?turn>)", "<$1")


def _role_line(role: Column) -> Column:
    """A role on one line: backslashes doubled, line breaks as backslash and n."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _role(line: Column) -> Column:
    parts = F.transform(F.split(line, r"\\\\"), lambda x: F.replace(x, F.lit("\\n"), F.lit("\n")))
    return F.array_join(parts, "\\")


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"), turn["text"], F.lit(CLOSE + "\n"))


def parse(formatted: Column | str) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    parts = F.split(formatted, OPEN)
    bodies = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda x: F.split(x, CLOSE)[0])
    cut = F.transform(bodies, lambda b: F.struct(F.substring_index(b, "\n", 1).alias("line"), b.alias("body")))
    return F.transform(cut, lambda x: F.struct(
        _role(unescape(x["line"])).alias("role"),
        unescape(F.substr(x["body"], F.length(x["line"]) + 2)).alias("text")))


def format_conversations(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: (conv_id, formatted, loss_spans, escaped).

    ``loss_spans`` are the character spans (start, length) of the texts of ``learned_role``, which a model learns to
    write.  Turns are ordered by turn number, then role and text; null roles and texts count as empty, and repeated
    rows are kept.  Raises an error should a conversation not parse back to its turns.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    turns = rows.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), empty(role).alias("role"), empty(text).alias("text")))).alias("turns"))
    plain = turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("source")) \
        .withColumn("lines", F.transform("source", lambda t: F.struct(_role_line(t["role"]).alias("role"), t["text"].alias("text")))) \
        .withColumn("raw", F.array_join(F.transform("lines", _rendered), ""))
    tried = plain.withColumn("escaped", parse("raw") != F.col("source"))
    written = tried.withColumn("written", F.when(~F.col("escaped"), F.col("lines")).otherwise(F.transform(
        "lines", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def walk(seen: Column, t: Column) -> Column:
        before = seen["at"] + len(OPEN) + F.length(t["role"]) + 1
        span = F.array(F.struct(before.alias("start"), F.length(t["text"]).alias("length")))
        return F.struct((before + F.length(t["text"]) + len(CLOSE) + 1).alias("at"),
                        F.when(t["role"] == learned_role, F.concat(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    done = written.withColumn("formatted", F.array_join(F.transform("written", _rendered), "")) \
        .withColumn("loss_spans", F.aggregate("written", start, walk, lambda x: x["spans"]))
    checked = F.when(parse("formatted") == F.col("source"), F.col("formatted")) \
        .otherwise(F.raise_error(F.lit("a formatted conversation does not parse back to its turns")))
    return done.select(F.col("conv_id").alias(conv_id), checked.alias("formatted"), "loss_spans", "escaped")


def learned_text(formatted: Column | str, spans: Column | str) -> Column:
    """All text under the loss spans, unescaped and joined."""
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(text, s["start"] + 1, s["length"]))), "")


def digests(formatted: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Digests of formatted conversations, taken from what a reader of the output sees."""
    read = formatted.withColumn("turns", parse("formatted")).withColumn("learned", learned_text("formatted", "loss_spans"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(conv_id, F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "escaped")
