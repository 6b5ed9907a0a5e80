"""Maps inside maps: an item may itself be a map, and each level ends under its own completion policy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from ..session import materialize
from .completion import CompletionRule, prepare_items, walk_batches
from .items import idx_chunk


@dataclass(frozen=True)
class MapLevel:
    """The maps of one level: rows (id, parent), where ``parent`` is the map one level up that has this one as an item.

    The items of a map that are maps themselves are walked by id.
    """

    name: str
    maps: DataFrame
    rule: CompletionRule


def walk_nested(levels: list[MapLevel], items: DataFrame) -> DataFrame:
    """Walk a tree of maps: (level, id, size, succeeded, failed, skipped, reason), one row per map that starts.

    ``levels`` go from the outside to the inside.  ``items`` are those of the innermost maps, from
    :func:`~durableframe.operators.completion.prepare_items`, with the map's ``id``.  Policies are settled from the inside
    to the outside: a map that ends with its rule's failure reason is a failed item of the map around it.  Then the maps
    inside skipped items are taken out, from the outside to the inside.  Maps and items whose parent is missing are left
    out.

    Tables of maps grow with the data but compress to little, so the planner would take them for small ones and send them
    through the driver; all joins with them are therefore merge joins.
    """
    maps, above = [], None
    for level in levels:
        rows = level.maps if above is None else level.maps.join(
            above.select(F.col("id").alias("parent")).hint("merge"), "parent", "left_semi")
        above = materialize(rows.select("id", "parent"), f"maps-{level.name}")
        maps.append(above)
    items = items.join(above.select("id").hint("merge"), "id", "left_semi")
    ends, labelled = [], []
    for level, rows in zip(reversed(levels), reversed(maps)):
        walk = walk_batches(items, level.rule, config=rows.select("id"), batch="id")
        ends.append(materialize(walk.batches.select(F.lit(level.name).alias("level"), "id", F.col("total").alias("size"),
                                                    "succeeded", "failed", "skipped", "reason"), f"ends-{level.name}"))
        labelled.append((walk, items))
        failed = F.col("reason") == level.rule.failure_reason
        inner = rows.join(ends[-1].select("id", failed.alias("failed")).hint("merge"), "id") \
            .select(F.col("parent").alias("id"), F.col("id").alias("item"), "failed")
        status = F.when(F.coalesce("failed", F.lit(False)), "FAILED").otherwise("SUCCEEDED")
        items = prepare_items(inner, ["item"], idx_chunk(idx="item"), status)
    out = started = ends.pop()
    while ends:
        walk, rows = labelled[len(ends)]
        ran = walk.label(rows.join(started.select("id").hint("merge"), "id", "left_semi")).filter(F.col("label").isin("SUCCEEDED", "FAILED"))
        started = materialize(ends.pop().join(ran.select(F.col("item").alias("id")).hint("merge"), "id", "left_semi").select(*out.columns), "started-maps")
        out = out.union(started)
    return out
