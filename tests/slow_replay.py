"""Sequential reference implementation of change log replay, used to verify the Spark jobs."""

from __future__ import annotations

from collections.abc import Sequence


def get_ordered_changes(change_log: list[dict], table_name: str) -> list[dict]:
    changes_by_seq = {
        change["seq"]: change
        for change in change_log
        if change["table_name"] == table_name
    }
    return [changes_by_seq[seq] for seq in sorted(changes_by_seq)]


def replay(
    snapshot: list[dict], change_log: list[dict], table_name: str, fields: Sequence[str]
) -> list[dict]:
    """Apply the change log to a tracks or users snapshot and return the rows with their `last_seq`.

    Null columns may be omitted.
    """
    rows_by_id = {row["id"]: dict(row) for row in snapshot}
    for change in get_ordered_changes(change_log, table_name):
        key = change[f"{table_name.removesuffix('s')}_id"]
        op = change["op"]
        set_columns = [name for name in change["set_columns"] or [] if name in fields]
        new_values = {
            name: (change["new_row"] or {}).get(name) for name in set_columns
        } | {"last_seq": change["seq"]}
        if op == "truncate":
            rows_by_id.clear()
        elif op == "delete":
            rows_by_id.pop(key, None)
        elif op == "insert" and key is not None:
            rows_by_id[key] = (
                dict(id=key, artist_id=change["artist_id"], play_count=0) | new_values
            )
        elif op == "update" and key in rows_by_id:
            rows_by_id[key] |= new_values
    return list(rows_by_id.values())


def replay_scores(change_log: list[dict]) -> list[tuple]:
    """Replay score changes and return the final (board, track_id, score, last_seq) rows."""
    scores = {}
    for change in get_ordered_changes(change_log, "track_scores"):
        new_row = change["new_row"] or {}
        key, score = (new_row.get("board"), change["track_id"]), new_row.get("score")
        if None not in (*key, score):
            base_score = (
                scores[key][0] if key in scores and change["op"] == "add" else 0
            )
            scores[key] = (base_score + score, change["seq"])
    return [(*key, *state) for key, state in scores.items()]
