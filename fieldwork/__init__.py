"""Survey fieldwork tracking on Spark.

The package turns daily respondent exports into a per-wave status ledger and
reports on it, as DataFrame plans:

* ``functions`` - column expressions (ID backfill, time parsing, name parsing).
* ``sources`` - table readers, archive and workbook codecs, sinks.
* ``operators`` - the DataFrame operators (repair, batch, upsert, reports,
  run log, history).
* ``plans`` - ready-made jobs that take a session and a table folder.
* ``streaming`` - incremental versions of the ingest and run-log jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
