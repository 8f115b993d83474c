"""Readers for the fieldwork tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "export_rows",
    "export_files",
    "landing_files",
    "sample_sheet",
    "invite_list",
    "wave_ledger",
    "panel_surveys",
    "panel_members",
    "task_log",
    "task_rules",
    "holiday_calendar",
    "intake_archives",
    "intake_samples",
    "reissued_ids",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Declared schemas of the fieldwork tables, so reads never infer them.
SCHEMAS = {
    "export_rows": "path string, feed string, row_no bigint, record bigint, uuid string, date string, "
    "id_temp string, ID string, status int, EndPartCode int, markers string",
    "export_files": "path string, feed string, modification_time timestamp, length bigint",
    "landing_files": "path string, modification_time timestamp, length bigint, content binary",
    "sample_sheet": "feed string, row_no bigint, ID string, SampleSource string, PPRespID string, IsTest int",
    "invite_list": "respondent_id string, wave string",
    "wave_ledger": "respondent_id string, panel_id bigint, sample_source string, status int, part_code int, "
    "completed_at timestamp_ntz, completed_on date, updated_at timestamp_ntz, wave string",
    "panel_surveys": "ID string, SurveyType string, SurveyStatus string, CompletionDate date, "
    "LastUpdateDate timestamp_ntz",
    "panel_members": "ID string, SegmentName string",
    "task_log": "event_no bigint, log_id string, task_id int, status int, message string, logged_at timestamp_ntz",
    "task_rules": "gate string, rule string, task_id int, allowed array<int>",
    "holiday_calendar": "holiday date, name string",
    "intake_archives": "path string, modification_time timestamp, length bigint, content binary",
    "intake_samples": "path string, modification_time timestamp, length bigint, content binary",
    "reissued_ids": "change_no bigint, old_id string, new_id string, changed_on date",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``, read with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).export_rows``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            if name not in self._read:
                self._read[name] = read_table(self.spark, self.root, name)
            return self._read[name]
        raise AttributeError(name)
