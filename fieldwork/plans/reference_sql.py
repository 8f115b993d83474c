"""DuckDB SQL stating what some jobs return, used to test them.

Each ``sql/NAME.sql`` file computes the result of the job ``NAME`` over the
tables registered as views under their own names. ``{NAME}`` in a file stands
for the SQL of the job ``NAME``.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    folder = resources.files("fieldwork.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql_for(name: str) -> str:
    text = (resources.files("fieldwork.plans") / "sql" / f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda other: sql_for(other[1]), text)


# Jobs whose result equals another job's, so they share its SQL: each stream,
# read to the end, returns what its batch job returns.
SAME_RESULT = {
    "stream_run_log_state": "run_log_state",
    "stream_task_daily_outcomes": "task_daily_outcomes",
    "stream_fieldwork_progress": "fieldwork_progress_history",
}


def for_jobs(jobs) -> dict[str, str]:
    """SQL per job name, for those of ``jobs`` whose result the SQL states exactly."""
    out = {n: sql_for(n) for n in names() if n in jobs}
    for job, same in SAME_RESULT.items():
        if job in jobs:
            out[job] = sql_for(same)
    return out
