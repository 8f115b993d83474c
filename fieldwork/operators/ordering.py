"""Order-dependent building blocks that stay parallel on skewed keys.

Two computations of the update job depend on row order: the dense ``seq`` of
the status batch and the comparison of each row with the previous row of the
same respondent. A plain ``Window.orderBy`` or ``Window.partitionBy(key)``
would put a whole table, or a whole hot key, into one task. The helpers here
split the work so that no task holds more than one range of the order or one
ordered bucket of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldwork import settings
from fieldwork.session import run_folder, stored


def number_rows(df: DataFrame, order: Sequence[str], name: str = "seq") -> DataFrame:
    """Number rows densely from 0 by the columns ``order``.

    The rows are sorted over all tasks by ranges of ``order`` and written once
    with their place in their range; each range then starts where the ranges
    before it end. Only that sum, over one row per range, is in one task and
    sent to all others, however many rows or files there are.
    """
    placed = stored(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()),
        run_folder(df.sparkSession, "numbered") + "/rows",
    ).withColumns({"_range": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND((1 << 33) - 1)})
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (
        placed.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + F.col("_place")).drop("_range", "_place", "_start")
    )


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    columns: Sequence[str],
    prefix: str = "prev_",
    bucket_rows: int = settings.ORDER_BUCKET_ROWS,
) -> DataFrame:
    """Add the previous row's ``columns`` within ``key``, by the unique ``order``: a long, or a struct that begins with one.

    Adds ``prefix + c`` for each column and ``has_previous``. The rows of a key
    are cut into buckets of that long ``// bucket_rows``: inside a bucket ``lag``
    does the work, and the first row of a bucket takes the last row of the
    key's nearest earlier bucket from a per-bucket summary. A key holding a
    third of all rows is therefore spread over many tasks, and the summary
    window sees only one row per bucket of that key.
    """
    keys = list(key)
    cols = list(columns)
    kind = df.schema[order].dataType
    place = F.col(order)[kind[0].name] if isinstance(kind, StructType) else F.col(order)
    bucket = F.floor(place / F.lit(bucket_rows)).cast("long")
    staged = df.withColumn("_bucket", bucket)

    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order)
    lagged = staged.withColumn("_prev", F.lag(F.struct(*cols)).over(in_bucket))

    last_of_bucket = staged.groupBy(*keys, "_bucket").agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last_of_bucket.select(*keys, "_bucket", F.lag("_last").over(by_bucket).alias("_carry"))

    joined = lagged.join(carried, keys + ["_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.withColumn("_prev_row", prev).withColumn("has_previous", F.col("_prev_row").isNotNull())
    out = out.withColumns({prefix + c: F.col("_prev_row")[c] for c in cols})
    return out.drop("_bucket", "_prev", "_carry", "_prev_row")
