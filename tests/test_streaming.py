"""Test streaming query output across micro-batches, mid-batch failures and restarts."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from listenlake.plans.warehouse.mart import MART_TABLE, mart_daily_listens
from listenlake.schemas import CHANGE_LOG, LISTENING_HISTORY
from listenlake.sources.change_log import USER_FIELDS
from listenlake.sources.lake import read_table
from listenlake.streaming.charts import chart_scores, maintain_chart_scores
from listenlake.streaming.feeds import build_checkpointed_writer, read_feed
from listenlake.streaming.listening import (
    listening_sessions,
    maintain_daily_mart,
    maintain_sessions,
)
from listenlake.streaming.live import expired_sessions, live_write_rates
from listenlake.streaming.rates import maintain_write_rates, write_rates
from listenlake.streaming.replication import (
    read_listen_replica,
    publish_listens,
    replicate_listens,
    replicate_users,
    user_replica,
)
from listenlake.streaming.state import replace_rows_by_key, id_range
from tests.slow_replay import replay, replay_scores
from tests.support import (
    assert_rows_match,
    read_exported_rows,
    stopped_at,
    to_sorted_tuples,
    write_rows,
)

HALF_HOUR = timedelta(minutes=30)


class FileStreamSource:
    """A directory-backed streaming source for tests that reads one file per micro-batch."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.delivered = []
        self.stream = read_feed(spark, str(folder), schema, files_per_batch=1)

    def deliver(self, rows):
        file = self.folder / f"{len(self.delivered):06d}.parquet"
        write_rows(file, self.schema.name, rows)
        table = pq.read_table(file)
        pq.write_table(
            table.append_column("added_at_source", pa.array([1] * len(rows))), file
        )
        self.delivered += table.to_pylist()


@pytest.fixture(autouse=True)
def frequent_merges(monkeypatch):
    """Lower the compaction interval so that a test's last micro-batch compacts the appended files."""
    monkeypatch.setattr("listenlake.streaming.state.BATCHES_PER_MERGE", 3)


@pytest.fixture
def log_feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "log", CHANGE_LOG)


@pytest.fixture
def listen_feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "listens", LISTENING_HISTORY)


def run_stream_with_restart(feed, rows, start_query, stop):
    """Stream randomly ordered rows in three batches. Yield after the first, and again after a failure and restart."""
    shuffled_rows = random.Random(0).sample(rows, len(rows))
    feed.deliver(shuffled_rows[0::3])
    start_query().awaitTermination()
    yield
    feed.deliver(shuffled_rows[1::3])
    feed.deliver(shuffled_rows[2::3])
    with stopped_at(stop):
        start_query().awaitTermination()
    start_query().awaitTermination()
    yield


def test_user_replica_is_current_after_every_run(spark, awkward, lake, log_feed):
    users = read_exported_rows(awkward, "users")
    changes = [
        change
        for change in read_exported_rows(awkward, "change_log")
        if change["op"] != "truncate"
    ]

    def start_query():
        return replicate_users(
            lake, log_feed.stream, read_table(spark, awkward, "users")
        )

    def assert_replica_matches_replay():
        replica_df = user_replica(lake)
        expected = replay(users, log_feed.delivered, "users", USER_FIELDS)
        assert replica_df.columns == [*users[0], "last_seq"]
        assert_rows_match(
            replica_df,
            [[user.get(name) for name in replica_df.columns] for user in expected],
        )

    for _ in run_stream_with_restart(
        log_feed, changes, start_query, stop="replica/users"
    ):
        assert_replica_matches_replay()
    log_feed.deliver([dict(seq=901, table_name="users", op="truncate")])
    start_query().awaitTermination()
    assert_replica_matches_replay()


@pytest.mark.parametrize(
    "stop", ["chart_journal", "live_chart_scores", "chart_leaders"]
)
def test_chart_scores_handle_out_of_order_events_duplicates_and_restarts(
    awkward, lake, log_feed, stop
):
    changes = read_exported_rows(awkward, "change_log")
    for _ in run_stream_with_restart(
        log_feed, changes, lambda: maintain_chart_scores(lake, log_feed.stream), stop
    ):
        expected = replay_scores(log_feed.delivered)
        assert_rows_match(chart_scores(lake), expected)
        ranked_scores = sorted(
            ((score, track) for board, track, score, _ in expected if board == "top"),
            reverse=True,
        )
        leaders_df = (
            lake.read("chart_leaders").filter("board = 'top'").orderBy("position")
        )
        assert [
            (row.score, row.track_id) for row in leaders_df.collect()
        ] == ranked_scores[:3]


def test_write_rates_count_each_call_in_two_sliding_windows(awkward, lake, log_feed):
    changes = read_exported_rows(awkward, "change_log")
    for _ in run_stream_with_restart(
        log_feed,
        changes,
        lambda: maintain_write_rates(lake, log_feed.stream),
        "write_rates",
    ):
        calls = {
            (row["batch_id"], row["op"], row["changed_at"])
            for row in log_feed.delivered
        }
        window_counts = Counter(
            (op, t - timedelta(seconds=t.second % 15 + offset))
            for _, op, t in calls
            for offset in (0, 15)
        )
        assert_rows_match(
            write_rates(lake),
            [(*window, count, count / 30) for window, count in window_counts.items()],
        )


def test_late_listens_extend_and_merge_sessions(awkward, lake, listen_feed):
    def compute_expected_sessions():
        sessions = []
        events = [(row["user_id"], row["listened_at"]) for row in listen_feed.delivered]
        for user, event_time in sorted(event for event in events if None not in event):
            if not sessions or sessions[-1][0] != user or sessions[-1][2] < event_time:
                sessions.append([user, event_time, None, 0])
            sessions[-1][2:] = event_time + HALF_HOUR, sessions[-1][3] + 1
        return sessions

    def start_query():
        return maintain_sessions(lake, listen_feed.stream)

    for _ in run_stream_with_restart(
        listen_feed,
        read_exported_rows(awkward, "listening_history"),
        start_query,
        "listening_sessions",
    ):
        assert_rows_match(listening_sessions(lake), compute_expected_sessions())


def test_streaming_mart_matches_batch_rebuild(spark, awkward, lake, listen_feed):
    listens = read_exported_rows(awkward, "listening_history")

    def start_query():
        return maintain_daily_mart(
            lake, listen_feed.stream, read_table(spark, awkward, "tracks")
        )

    for _ in run_stream_with_restart(
        listen_feed, listens + listens[:300], start_query, MART_TABLE
    ):
        assert (
            sum(day.total_listens for day in lake.read(MART_TABLE).collect())
            == lake.read("fact_listening").count()
        )
    assert_rows_match(lake.read(MART_TABLE), mart_daily_listens(spark, awkward))


@pytest.mark.parametrize("via_root", [True, False])
def test_listen_replica_applies_initial_and_incremental_loads(
    awkward, lake, listen_feed, via_root
):
    listens = read_exported_rows(awkward, "listening_history")
    for batch in (listens[:700], listens[700:]):
        listen_feed.deliver(batch)
        published = publish_listens(listen_feed.stream, [2024, 2025], via_root=via_root)
        replicate_listens(lake, "listens", published).awaitTermination()

        valid_rows = [
            r
            for r in listen_feed.delivered
            if None not in (r["user_id"], r["track_id"], r["listened_at"])
        ]
        listen_years = [(row["id"], row["listened_at"].year) for row in valid_rows]
        expected = [
            (listen_id, f"listening_history_{year}")
            for listen_id, year in listen_years
            if year in (2024, 2025)
        ]
        assert_rows_match(
            read_listen_replica(lake, "listens").select("id", "partition_name"),
            expected,
        )


def test_repeated_upserts_do_not_rewrite_unaffected_partitions(spark, lake):
    state_table = lake.table("state", partition_by=id_range("id"))
    state_table.replace(spark.range(0, 300_000, 1000).withColumn("value", lit(-1)))
    unaffected_files = {
        file for file in state_table.read().inputFiles() if "partition=0/" not in file
    }
    for batch_id in range(40):
        key_df = spark.range(batch_id * 1000, batch_id * 1000 + 1, numPartitions=1)
        replace_rows_by_key(
            state_table,
            key_df,
            key_df.withColumn("value", lit(batch_id)),
            batch_id=batch_id,
        )
    current_files = set(state_table.read().inputFiles())
    assert (
        len(unaffected_files) >= 4
        and unaffected_files < current_files
        and len(current_files - unaffected_files) == 1
    )
    assert_rows_match(
        state_table.read(),
        [(key * 1000, key if key < 40 else -1) for key in range(300)],
    )
    assert state_table.notes["batch_id"] == 39


def test_late_row_rewrites_one_partition_per_stream(
    spark, empty, lake, log_feed, listen_feed
):
    def run_batch(seq, *partitions):
        event_times = {
            partition * 100_000: datetime(2026, 2, partition, 12, seq)
            for partition in partitions
        }
        listen_feed.deliver(
            [
                dict(id=seq + key, user_id=1, listened_at=ts)
                for key, ts in event_times.items()
            ]
        )
        changes = [
            dict(batch_id=seq, changed_at=ts, user_id=key, track_id=key)
            for key, ts in event_times.items()
        ]
        score_fields = dict(
            table_name="track_scores",
            op="set",
            new_row=dict(board="top", score=Decimal(5 - seq)),
        )
        log_feed.deliver(
            [
                dict(
                    change, seq=change["user_id"] + seq, table_name="users", op="insert"
                )
                for change in changes
            ]
            + [
                dict(change, seq=change["user_id"] + seq + 1, **score_fields)
                for change in changes
            ]
        )
        queries = [
            maintain_sessions(lake, listen_feed.stream),
            maintain_write_rates(lake, log_feed.stream),
            maintain_chart_scores(lake, log_feed.stream),
            replicate_users(lake, log_feed.stream, read_table(spark, empty, "users")),
        ]
        for query in queries:
            query.awaitTermination()
        table_names = (
            "listening_sessions",
            "write_rates",
            "live_chart_scores",
            "replica/users",
        )
        return [set(lake.table(name).folders()) for name in table_names]

    for folders_before, folders_after in zip(run_batch(0, 1, 2, 3, 4), run_batch(2, 3)):
        assert (
            len(folders_before) == len(folders_after) == 4
            and len(folders_before & folders_after) == 3
        )
    leaders_df = lake.read("chart_leaders").select("position", "track_id")
    assert to_sorted_tuples(leaders_df) == [(1, 400_000), (2, 200_000), (3, 100_000)]


def read_stream_output(lake, stream_df):
    build_checkpointed_writer(stream_df, lake, "live", None).format("parquet").start(
        f"{lake.root}/live"
    ).awaitTermination()
    output_df = lake.spark.read.schema(stream_df.schema).parquet(f"{lake.root}/live")
    timestamp_cols = [name for name, dtype in output_df.dtypes if dtype == "timestamp"]
    return output_df.withColumns(
        {name: output_df[name].cast("timestamp_ntz") for name in timestamp_cols}
    )


def test_live_sessions_are_emitted_after_watermark_passes(lake, listen_feed):
    noon = datetime(2024, 5, 1, 12)
    stream_df = expired_sessions(listen_feed.stream, "1 hour")
    listen_feed.deliver(
        [dict(id=i, user_id=1, listened_at=noon + i * HALF_HOUR) for i in range(2)]
    )
    assert read_stream_output(lake, stream_df).isEmpty()
    listen_feed.deliver([dict(id=9, user_id=2, listened_at=noon + timedelta(hours=3))])
    assert to_sorted_tuples(read_stream_output(lake, stream_df)) == [
        (1, noon, noon + 2 * HALF_HOUR, 2)
    ]


def test_live_rates_count_bulk_statement_once(lake, log_feed):
    noon = datetime(2024, 5, 1, 12)
    bulk_changes = [
        dict(seq=i, batch_id=1, op="update", changed_at=noon) for i in range(5)
    ]
    log_feed.deliver(
        [
            *bulk_changes,
            dict(seq=9, batch_id=2, op="insert", changed_at=noon + HALF_HOUR),
        ]
    )
    expected = [
        ("update", noon - timedelta(seconds=offset), 1, 1 / 30) for offset in (0, 15)
    ]
    assert_rows_match(
        read_stream_output(lake, live_write_rates(log_feed.stream, "1 minute")),
        expected,
    )
