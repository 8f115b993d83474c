"""Jobs about people rather than rows: who is who, and whom to mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.functions import normalize_panel_id
from fieldwork.operators import ledger, people
from fieldwork.plans import audits, daily
from fieldwork.plans.common import status_batch, tables
from fieldwork.sources.tables import Tables


def link_respondent_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which respondent IDs belong to one person, so that people are counted and paid once.

    IDs are linked by export rows that hold both, by reissues and by a shared
    panel ID. Uninvited online rows are left out: sessions recovered
    automatically share one placeholder ID, which would link strangers.
    """
    t = tables(spark, sf_dir)
    invited = t.invite_list.where(F.col("wave") == settings.CURRENT_WAVE).select(F.col("respondent_id").alias("id_temp"))
    held = t.export_rows.select("feed", "id_temp", "ID").distinct()
    unchecked = (F.col("feed") == "offline") | ((F.col("feed") == "online") & F.col("id_temp").isNull())
    online = held.where((F.col("feed") == "online") & F.col("id_temp").isNotNull()).join(invited, "id_temp", "left_semi")
    pairs = (
        held.where(unchecked).select("id_temp", "ID")
        .union(online.select("id_temp", "ID"))
        .union(t.reissued_ids.select("old_id", "new_id"))
    )
    panel_ids = t.sample_sheet.select(F.col("ID").alias("respondent_id"), normalize_panel_id("PPRespID").alias("panel_id")).union(
        t.wave_ledger.select("respondent_id", F.nullif("panel_id", F.lit(0)))
    )
    return people.link_ids(pairs, panel_ids.where("respondent_id is not null"))


def respondent_mailing_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whom to mail after the daily update: incentives for new completes, reminders for the rest."""
    new = daily.run_update(spark, sf_dir, job="respondent_mailing_list")
    return people.mailing_list(
        ledger.stored_rows(new, settings.CURRENT_WAVE),
        ledger.stored_rows(tables(spark, sf_dir).wave_ledger, settings.CURRENT_WAVE),
        audits.invited_never_started(spark, sf_dir),
    )


def _updated_wave(t: Tables) -> DataFrame:
    """The current wave's ledger rows after the daily update."""
    return ledger.stored_rows(ledger.upsert_status(t.wave_ledger, status_batch(t)), settings.CURRENT_WAVE)


def pay_incentives_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The incentives to pay after the daily update: one for each person with a new complete."""
    t = tables(spark, sf_dir)
    who = link_respondent_ids(spark, sf_dir).select("respondent_id", "person_id")
    return people.incentives(_updated_wave(t), ledger.stored_rows(t.wave_ledger, settings.CURRENT_WAVE), who)


def wave_dispositions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Final disposition of everyone sampled or invited, also of those who never started."""
    t = tables(spark, sf_dir)
    invited = t.invite_list.where(F.col("wave") == settings.CURRENT_WAVE)
    exported = t.export_rows.select(F.explode(F.array("id_temp", "ID")).alias("respondent_id"))
    return people.dispositions(_updated_wave(t), t.sample_sheet, invited, exported)
