"""The headerless title catalog: typed entries, rejected lines, and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.parsing import strict_int, unquote_title
from ratingflow.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small


def _split_catalog_line(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), ",", 3)
    return lines.select(
        "line_no", "line",
        (F.size(parts) == 3).alias("has_fields"),
        strict_int(F.get(parts, 0)).alias("item_id"),
        strict_int(F.get(parts, 1)).alias("release_year"),
        F.get(parts, 2).alias("raw_title"),
    )


def scan_catalog(lines: DataFrame) -> DataFrame:
    """One typed catalog entry per item id.

    Each line is ``id,year,title``, split at its first two commas only, so a
    title keeps its commas. A quoted title loses its surrounding quotes and
    doubled inner quotes become one; an empty title is null; a year that is not
    a number (``NULL``) is null. When an id repeats, its first line wins.
    """
    typed = _split_catalog_line(lines).where(F.col("has_fields") & F.col("item_id").isNotNull())
    title = unquote_title(F.col("raw_title"))
    entries = typed.select("item_id", "line_no", "release_year",
                           F.when(title != "", title).alias("title"))
    first = entries.groupBy("item_id").agg(
        F.min_by(F.struct("release_year", "title"), F.col("line_no")).alias("entry"))
    return first.select("item_id", "entry.release_year", "entry.title")


def catalog_rejects(lines: DataFrame) -> DataFrame:
    """Catalog lines that give no entry: ``bad_id`` for lines without an
    integer id (or fewer than two commas), else ``duplicate_id`` for an id
    already given by an earlier line."""
    typed = _split_catalog_line(lines)
    bad = typed.where(~F.col("has_fields") | F.col("item_id").isNull()).select(
        "line_no", "line", F.lit("bad_id").alias("reason"))
    good = typed.where(F.col("has_fields") & F.col("item_id").isNotNull())
    first_line = good.groupBy("item_id").agg(F.min("line_no").alias("first_line_no"))
    duplicates = (good.join(first_line, "item_id")
                  .where(F.col("line_no") != F.col("first_line_no"))
                  .select("line_no", "line", F.lit("duplicate_id").alias("reason")))
    return bad.unionByName(duplicates)


def with_catalog(facts: DataFrame, catalog: DataFrame, columns: tuple[str, ...] = ("title",),
                 how: str = "inner", max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join catalog columns onto facts by ``item_id``.

    The catalog is a small dimension (tens of thousands of titles), so it is
    broadcast once its measured size is known to fit; facts never shuffle for it.
    """
    side = catalog.select("item_id", *columns)
    return facts.join(broadcast_if_small(side, max_broadcast_bytes), "item_id", how)


def catalog_items(catalog: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Item ids of the catalog, broadcast when small, for semi and anti joins."""
    return broadcast_if_small(catalog.select("item_id"), max_broadcast_bytes)


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changed between two deliveries of the catalog: a row per item and change (``added``,
    ``removed``, ``retitled``, ``redated``) with the old and new values. Titles are compared as
    exact text."""
    side = lambda catalog, name: catalog.select(
        "item_id", F.col("title").alias(f"{name}_title"), F.col("release_year").alias(f"{name}_year"), F.lit(True).alias(f"in_{name}"))
    both = side(old, "old").join(side(new, "new"), "item_id", "full_outer")
    differs = lambda column: ~F.col(f"old_{column}").eqNullSafe(F.col(f"new_{column}"))
    kinds = (F.when(F.col("in_old").isNull(), F.array(F.lit("added")))
             .when(F.col("in_new").isNull(), F.array(F.lit("removed")))
             .otherwise(F.array_compact(F.array(
                 F.when(differs("title"), "retitled"), F.when(differs("year"), "redated")))))
    return both.select("item_id", F.explode(kinds).alias("change"), "old_title", "new_title", "old_year", "new_year")
