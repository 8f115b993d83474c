"""The export file catalogue: which workbook is current, per folder and feed.

A catalogue row describes one file (path, modification time, length). The
choices here run on the catalogue alone, before any export row is read, so
the row scan only touches the chosen files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.functions import export_feed, export_name_date, folder_of

#: Stands for the date of a file whose name has none.
UNDATED = dt.date(1900, 1, 1)


def export_catalogue(files: DataFrame) -> DataFrame:
    """Catalogue rows of export workbooks, with feed and date read from the name.

    Keeps files named ``{feed}_status_...xlsx`` (exact case); the catalogue's
    own feed column is not trusted. ``name_date`` is the yyyyMMdd after the
    prefix, or NULL when the name carries none.
    """
    return files.select(
        "path",
        "modification_time",
        "length",
        folder_of("path").alias("folder"),
        export_feed("path").alias("feed"),
        export_name_date("path").alias("name_date"),
    ).where(F.col("feed").isNotNull())


def _newest(catalogue: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the file with the greatest modification time, ties to the greatest path."""
    win = F.max(F.struct("modification_time", "path", "length")).alias("_win")
    return catalogue.groupBy(*by).agg(win).select(
        *by,
        F.col("_win.path").alias("path"),
        F.col("_win.modification_time").alias("modification_time"),
        F.col("_win.length").alias("length"),
    )


def latest_snapshot(files: DataFrame, feeds: tuple[str, ...] = settings.FEEDS) -> DataFrame:
    """Newest export workbook per folder and feed, by modification time.

    The date in the name plays no part, so a late download of an older day
    wins. A feed with no matching file in the whole catalogue fails the job.
    """
    newest = _newest(export_catalogue(files), ["folder", "feed"]).select(
        "folder", "feed", "path", "modification_time"
    )
    require_feeds(files, feeds)
    return newest


def require_feeds(files: DataFrame, feeds: tuple[str, ...] = settings.FEEDS) -> None:
    """Fail when a feed has no export workbook anywhere in the catalogue.

    Reads at most one row per feed back to the driver.
    """
    present = {
        r["feed"] for r in export_catalogue(files).select("feed").distinct().limit(len(feeds) + 1).collect()
    }
    missing = [f for f in feeds if f not in present]
    if missing:
        raise ValueError(f"no export file for feed {', '.join(missing)}")


def daily_files(files: DataFrame) -> DataFrame:
    """The day's file per folder, feed and name date: the newest of its copies."""
    dated = export_catalogue(files).where(F.col("name_date").isNotNull())
    return _newest(dated, ["folder", "feed", "name_date"])


def history_day(path: str = "path") -> Column:
    """The folder of the partitioned history that a file's rows belong to: its name date, or a fixed early day."""
    return F.coalesce(export_name_date(path), F.lit(UNDATED))


def rows_of_files(chosen: DataFrame, export_rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Export rows of the chosen files, with the feed of the file's name.

    ``chosen`` has one row per file, so the join fans out nothing; adaptive
    execution broadcasts it when its measured size allows. If the rows are a
    history in folders by feed and name date, only the folders of the chosen
    files are read: their feeds and days, which the calendar bounds, prune the
    scan while the job runs.
    """
    if "name_date" in export_rows.columns:
        days = chosen.where(F.col("feed").isin(*settings.FEEDS)).select("feed", history_day().alias("name_date")).distinct()
        export_rows = export_rows.join(F.broadcast(days), ["feed", "name_date"], "left_semi").drop("name_date")
    picked = chosen.select("path", F.col("feed").alias("_file_feed"), *extra)
    return (
        export_rows.join(picked, "path")
        .drop("feed")
        .withColumnRenamed("_file_feed", "feed")
    )


def late_files(files: DataFrame) -> DataFrame:
    """Files overtaken by a later-named file of the same folder and feed.

    For each file, counts the files of its folder and feed with a later name
    date and an earlier modification time, without listing file pairs and
    without putting a folder's files into one task.

    Two modification times ``a < b`` first differ at one bit ``k``, where
    ``a`` has 0 and ``b`` has 1, and agree on every higher bit (the block
    ``t >> (k + 1)``). So every file is a point at the levels where its time
    has a 0 bit and a query where it has a 1 bit, and the earlier files of a
    query are exactly the points of its own block over all levels. Within one
    level and block, points are first counted per name date; a running sum in
    descending date order then gives each query date the number of points
    with a later date. A window therefore holds one row per name date of a
    block, a number bounded by the calendar, however many files a folder has.
    """
    cat = export_catalogue(files).where(F.col("name_date").isNotNull())
    timed = cat.where(F.col("modification_time").isNotNull())
    keys = ["folder", "feed", "_level", "_block", "name_date"]
    span = timed.agg(
        F.min(F.unix_micros("modification_time")).alias("lo"), F.max(F.unix_micros("modification_time")).alias("hi")
    ).first()
    if span is None or span["lo"] is None:
        return cat.where(F.lit(False)).select(
            "path", "folder", "feed", "name_date", "modification_time", F.lit(0).cast("long").alias("overtaken")
        )
    levels = max(1, int(span["hi"] - span["lo"]).bit_length())
    t = F.unix_micros("modification_time") - F.lit(span["lo"])
    by_level = timed.select(
        "path", "folder", "feed", "name_date", t.alias("_t"), F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("_level")
    ).select(
        "path",
        "folder",
        "feed",
        "name_date",
        "_level",
        (F.expr("shiftright(_t, _level)") % 2 == 1).alias("_is_query"),
        F.expr("shiftright(_t, _level + 1)").alias("_block"),
    )
    points = by_level.where(~F.col("_is_query")).groupBy(*keys).agg(F.count(F.lit(1)).alias("_points"))
    asks = by_level.where(F.col("_is_query")).select(*keys).distinct().withColumn("_points", F.lit(0).cast("long"))
    later_first = Window.partitionBy("folder", "feed", "_level", "_block").orderBy(
        F.col("name_date").desc(), F.col("_ask").desc()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = (
        points.withColumn("_ask", F.lit(False))
        .unionByName(asks.withColumn("_ask", F.lit(True)))
        .withColumn("_earlier", F.sum("_points").over(later_first))
        .where(F.col("_ask") & (F.col("_earlier") > 0))
        .select(*keys, "_earlier")
    )
    counted = (
        by_level.where(F.col("_is_query"))
        .join(answered, keys)
        .groupBy("path")
        .agg(F.sum("_earlier").cast("long").alias("overtaken"))
    )
    return cat.join(counted, "path").select(
        "path", "folder", "feed", "name_date", "modification_time", "overtaken"
    )
