"""Days on which an item gets far more ratings than usual for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.operators.catalog import with_catalog
from ratingflow.operators.rollup import daily_item_totals
from ratingflow.operators.windows import DAY_SECONDS, as_timestamp

USUAL_DAYS = 30
DEVIATIONS = 3


def rating_surges(ratings: DataFrame, catalog: DataFrame, days: int = USUAL_DAYS,
                  deviations: int = DEVIATIONS) -> DataFrame:
    """Catalog items and days whose number of ratings is more than ``deviations`` standard
    deviations (of at least one rating) above the mean of the ``days`` days before.

    Days without ratings count as 0. An item's first ``days`` days are left out, as there is
    nothing yet to compare them with. The test is done in whole numbers, multiplied by
    ``days``, so that a count exactly on the limit is never taken for a surge.
    """
    item = Window.partitionBy("item_id")
    before = item.orderBy("day").rangeBetween(-days * DAY_SECONDS, -DAY_SECONDS)
    rows = F.col("rows").cast("decimal(12,0)")
    earlier = lambda value: F.coalesce(F.sum(value).over(before), F.lit(0))
    daily = daily_item_totals(ratings).select(
        "*", F.min("day").over(item).alias("first_day"), earlier(F.col("rows")).alias("usual_rows"),
        earlier(rows * rows).alias("squares"), earlier(F.col("rated")).alias("usual_rated"),
        F.sum("rating_total").over(before).alias("usual_total"))
    whole = lambda value: value.cast("decimal(19,0)")
    above = whole(days * F.col("rows") - F.col("usual_rows"))
    usual = whole(F.col("usual_rows"))
    spread = F.greatest(F.lit(days * days).cast("decimal(38,0)"), (days * F.col("squares") - usual * usual).cast("decimal(38,0)"))
    surges = daily.where(
        (F.col("day") - F.col("first_day") >= days * DAY_SECONDS) & (above > 0)
        & ((above * above).cast("decimal(38,0)") > (deviations * deviations * spread)))
    mean = lambda total, count: F.when(F.col(count) > 0, F.col(total) / F.col(count))
    return with_catalog(surges, catalog).select(
        as_timestamp(F.col("day")).cast("date").alias("day"), "item_id", "title", F.col("rows").alias("rating_count"),
        (F.col("usual_rows") / days).alias("usual_count"), mean("rating_total", "rated").alias("rating_mean"),
        mean("usual_total", "usual_rated").alias("usual_mean"))
