"""Respondent IDs that belong to one person, and whom to write to."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.operators.components import connected_components
from fieldwork.session import run_folder, stored


def link_ids(pairs: DataFrame, panel_ids: DataFrame) -> DataFrame:
    """Group respondent IDs into people.

    ``pairs`` has two columns of IDs that belong together; either may be NULL,
    and the other is then an ID without a link. ``panel_ids`` has
    ``respondent_id`` and ``panel_id``: IDs with one panel ID belong together.
    Returns each distinct non-NULL ID with ``person_id``, the smallest ID that
    any chain of links reaches, and ``ids``, how many IDs the person has.
    """
    left, right = pairs.columns
    folder = run_folder(pairs.sparkSession, "link_ids")
    pairs = pairs.select(F.col(left).alias("a"), F.col(right).alias("b")).distinct()
    panels = stored(panel_ids.select("respondent_id", "panel_id").distinct(), f"{folder}/panel_ids")
    # Each ID links to its panel ID's smallest one: as many links as IDs, not pairs within a panel ID.
    first = panels.where("panel_id is not null").groupBy("panel_id").agg(F.min("respondent_id").alias("b"))
    by_panel = panels.join(first, "panel_id").select(F.col("respondent_id").alias("a"), "b")
    links = stored(
        pairs.unionByName(by_panel).unionByName(panels.select(F.col("respondent_id").alias("a"), F.col("respondent_id").alias("b"))),
        f"{folder}/links",
    )
    ids = links.select(F.explode(F.array("a", "b")).alias("respondent_id")).where("respondent_id is not null").distinct()
    people = connected_components(links).withColumnsRenamed({"node": "respondent_id", "component": "person_id"})
    grouped = stored(
        ids.join(people, "respondent_id", "left").withColumn("person_id", F.coalesce("person_id", "respondent_id")),
        f"{folder}/people",
    )
    sizes = grouped.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids"))
    return grouped.join(sizes, "person_id").select("respondent_id", "person_id", "ids")


def mailing_list(new: DataFrame, before: DataFrame, not_started: DataFrame) -> DataFrame:
    """Whom to mail after an update, and why.

    ``new`` and ``before`` are one wave's ledger after and before the update,
    ``not_started`` has the ``respondent_id`` of invited people without an
    export row. New completes get their incentive once; people with a part
    left, unfinished ones and those not started are reminded.
    """
    paid = before.where(F.col("status") == settings.STATUS_COMPLETED).select("respondent_id", F.lit(True).alias("_paid"))
    current = new.dropDuplicates(["respondent_id"]).join(paid.distinct(), "respondent_id", "left")
    reason = (
        F.when((F.col("status") == settings.STATUS_COMPLETED) & F.col("_paid").isNull(), "incentive")
        .when((F.col("status") == settings.STATUS_PARTIAL) & (F.col("part_code") == 1), "part_two")
        .when((F.col("status") == settings.STATUS_PARTIAL) & F.col("part_code").isNull(), "unfinished")
    )
    known = current.select(
        "respondent_id", reason.alias("reason"), "panel_id", "sample_source", F.col("completed_at").alias("last_activity")
    ).where(F.col("reason").isNotNull())
    silent = not_started.select("respondent_id").distinct().join(new, "respondent_id", "left_anti")
    return known.unionByName(silent.withColumn("reason", F.lit("not_started")), allowMissingColumns=True)


def incentives(new: DataFrame, before: DataFrame, people: DataFrame) -> DataFrame:
    """One incentive for each person with a new complete, whichever of their IDs has it.

    ``new`` and ``before`` are one wave's ledger after and before the update,
    ``people`` has each ``respondent_id``'s ``person_id``. A person with a
    complete before the update was paid then. The earliest complete is paid.
    """
    done = F.col("status") == settings.STATUS_COMPLETED
    paid = before.where(done).select("respondent_id").join(people, "respondent_id").select("person_id")
    completes = new.where(done).join(people, "respondent_id").join(paid, "person_id", "left_anti")
    order = F.struct(F.col("completed_at").isNull(), "completed_at", "respondent_id")
    row = F.struct("respondent_id", "panel_id", "sample_source", "completed_at")
    first = completes.groupBy("person_id").agg(F.min_by(row, order).alias("_row"), F.count_distinct("respondent_id").alias("completes"))
    return first.select("person_id", "_row.*", "completes")


def dispositions(new: DataFrame, sample: DataFrame, invited: DataFrame, exported: DataFrame) -> DataFrame:
    """What became of everyone who was sampled or invited or is in the wave's ledger ``new``.

    ``sample`` is the sample sheet, ``invited`` has the wave's
    ``respondent_id``, ``exported`` every ``respondent_id`` of an export row.
    All facts about an ID meet in one aggregate. That one sorts its rows, so the
    exported IDs, one or two for each export row, are first made distinct by hashing.
    """
    yes = F.lit(True)
    facts = [
        sample.select(F.col("ID").alias("respondent_id"), yes.alias("sampled"), F.struct("row_no", "SampleSource").alias("sheet")),
        invited.select("respondent_id", yes.alias("invited")),
        exported.select("respondent_id").distinct().withColumn("exported", yes),
        new.select("respondent_id", F.struct("status", "part_code", "sample_source").alias("ledger")),
    ]
    known = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts).where("respondent_id is not null")
    flags = [F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("sampled", "invited", "exported")]
    person = known.groupBy("respondent_id").agg(*flags, F.min("sheet").alias("sheet"), F.max("ledger").alias("ledger"))
    status, part = F.col("ledger.status"), F.col("ledger.part_code")
    disposition = (
        F.when(F.col("ledger").isNull(), F.when(F.col("exported"), "not_recorded").otherwise("not_started"))
        .when(status == settings.STATUS_COMPLETED, "completed")
        .when(status == settings.STATUS_DISQUALIFIED, "disqualified")
        .when(status == settings.STATUS_OVER_QUOTA, "over_quota")
        .when((status == settings.STATUS_PARTIAL) & (part == 1), "part_one_only")
        .when((status == settings.STATUS_PARTIAL) & part.isNull(), "in_progress")
        .otherwise("unknown")
    )
    source = F.when(F.col("ledger").isNull(), F.col("sheet.SampleSource")).otherwise(F.col("ledger.sample_source"))
    return person.where(F.col("sampled") | F.col("invited") | F.col("ledger").isNotNull()).select(
        "respondent_id", "sampled", "invited", source.alias("sample_source"), disposition.alias("disposition")
    )
