"""A row-by-row model of the ledger update, written from the job's rules.

Each batch row is looked up against the stored state, as the update job
does one respondent at a time; the Spark fold must give the same ledger.
"""

from __future__ import annotations


def norm_part(part):
    return 1 if part == 1 else None


def apply_rows(state: dict, rows: list[dict], mode: str, run_ts) -> dict:
    """Apply ``rows`` (already in seq order) to ``state`` {respondent_id: row}."""
    state = {k: dict(v) for k, v in state.items()}
    for r in rows:
        cur = state.get(r["respondent_id"])
        if cur is None:
            state[r["respondent_id"]] = {
                "panel_id": r["panel_id"],
                "sample_source": r["sample_source"],
                "status": r["status"],
                "part_code": norm_part(r["part_code"]),
                "completed_at": r["completed_at"],
                "completed_on": r["completed_on"],
                "updated_at": r.get("run_time", run_ts),
            }
            continue
        if mode == "refresh":
            skip = r["status"] is not None and r["status"] == cur["status"] and r["part_code"] == 1 and cur["part_code"] == 1
        else:
            skip = r["status"] == cur["status"] and norm_part(r["part_code"]) == cur["part_code"]
        if skip:
            continue
        cur.update(
            status=r["status"],
            part_code=norm_part(r["part_code"]),
            completed_at=r["completed_at"],
            completed_on=r["completed_on"],
            updated_at=r.get("run_time", run_ts),
        )
    return state
