"""Default parameters of the fieldwork jobs.

The jobs take every one of these as an argument; the defaults describe the
current wave of the survey.
"""

import datetime as dt

# Wave whose ledger the update job writes and the reports read.
CURRENT_WAVE = "Wave 8"
# Wave the returning-respondent comparison looks back to.
PREVIOUS_WAVE = "Wave 7"
# Clock value of the daily update run (one value per run, so results repeat).
RUN_TS = dt.datetime(2024, 3, 2, 6, 0, 0)
# Run date under which landed archives are staged.
RUN_DATE = dt.date(2024, 3, 2)
# Panel report cutoff: surveys updated after this instant are reported.
PANEL_CUTOFF = dt.datetime(2023, 12, 12, 0, 0, 0)
# First and last day the run-log gates are evaluated for.
GATE_FIRST_DAY = dt.date(2023, 11, 20)
GATE_LAST_DAY = dt.date(2024, 3, 1)
# Time of day at which a replayed daily update runs.
REPLAY_RUN_TIME = dt.time(6, 0, 0)

# The two export feeds, in the order the update job stacks them.
FEEDS = ("offline", "online")

# Vendor status codes of an export row.
STATUS_DISQUALIFIED = 1
STATUS_OVER_QUOTA = 2
STATUS_COMPLETED = 3
STATUS_PARTIAL = 4
# Run-log statuses: -1 means the task did not run that day.
RUN_STATUS_NONE = -1
RUN_STATUS_SUCCEEDED = 1
RUN_STATUS_STARTED = 2
RUN_STATUS_FAILED = 3
VALID_RUN_STATUSES = (-1, 1, 2, 3)
# Message of the event that opens a run.
RUN_START_MESSAGE = "task has started"

# Columns every export workbook must carry, in export order.
EXPORT_COLUMNS = ("record", "uuid", "date", "id_temp", "ID", "status", "EndPartCode", "markers")

# Cell texts a workbook reader treats as missing.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A")
# Panel-ID texts the status batch treats as missing.
PANEL_ID_MISSING_TOKENS = ("", "NA", "N/A", "NULL", "None", "nan")

# Rows per ordered bucket when a per-key running computation is split so that
# one very large key never lands in a single task.
ORDER_BUCKET_ROWS = 1 << 20
# Buckets a NULL join key is salted over.
NULL_KEY_SALT = 32
