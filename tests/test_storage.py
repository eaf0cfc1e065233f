"""Test table storage, physical layouts and the shared working directory."""

import os
import time
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from listenlake.plans.search.attributes import attribute_postings
from listenlake.plans.search.text import track_search_terms
from listenlake.plans.storage.clustering import clustered_track_lookups, table_footprint
from listenlake.plans.storage.partitions import (
    partition_likes_by_user,
    partition_listens_by_year,
    pruned_partition_reads,
    shard_tracks_by_id,
)
from listenlake.schemas import EXPORT_TIME
from listenlake.session import (
    materialize,
    run_concurrently,
    transient_steps,
    new_work_path,
)
from listenlake.sources.layouts import (
    read_between,
    read_equal,
    get_stored_layout,
    write_sorted,
)
from listenlake.sources.lease import AlreadyRunningError, exclusive_run
from tests.support import (
    assert_rows_match,
    read_exported_rows,
    create_df,
    count_scanned_rows,
    settings,
    stopped_at,
    to_sorted_tuples,
    write_parquet_tables,
)


def corrupt_partitions_except(table, partition_suffix: str) -> None:
    """Corrupt partitions whose path does not end with `partition_suffix`, so any read that opens them fails."""
    other_partitions = [
        folder for folder in table.folders() if not folder.endswith(partition_suffix)
    ]
    assert 0 < len(other_partitions) < len(table.folders())
    for folder in other_partitions:
        for file in Path(folder).glob("part-*"):
            file.write_bytes(b"not parquet")


def test_table_can_be_overwritten_by_query_on_itself(spark, lake):
    original_df = lake.table("t").replace(spark.range(3)).read()
    lake.table("t").replace(original_df.filter("id > 0"))
    assert to_sorted_tuples(lake.read("t")) == [(1,), (2,)]
    assert original_df.count() == 3
    assert lake.table("t").unused_folders() == [
        os.path.dirname(urlparse(original_df.inputFiles()[0]).path)
    ]


def test_interrupted_write_preserves_previous_version(spark, lake):
    lake.table("t").replace(spark.range(2))
    with stopped_at("t"):
        lake.table("t").replace(spark.range(5))
    assert lake.read("t").count() == 2
    assert lake.table("t").append_new(spark.range(3), "id").read().count() == 3


def test_second_writer_fails_on_commit_conflict(spark, lake):
    first_writer = lake.table("t")
    second_writer = lake.table("t")
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert lake.read("t").count() == 1


def test_appends_preserve_metadata_and_support_incremental_reads(spark, lake):
    table = lake.table("t", partition_by="part")
    table.replace(
        create_df(spark, "part string, n int", [("01", 1), (None, 2)]), origin="first"
    )
    table.append(create_df(spark, "part string, n int", [("01", 3)]))
    assert_rows_match(lake.read("t"), [("01", 1), (None, 2), ("01", 3)])
    assert_rows_match(table.read(after_version=1), [("01", 3)])
    assert lake.table("t").notes == {"origin": "first"}


def test_compaction_merges_appends_without_rewriting_base_files(spark, lake):
    table = lake.table("t").replace(spark.range(1))
    (base_folder,) = table.folders()
    for key in (1, 2, 3):
        table.append(spark.range(key, key + 1))
    table.compact(lambda df: df.coalesce(1))
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (2,), (3,)]
    assert (
        len(table.folders()) == 2
        and base_folder in table.folders()
        and table.base_version == table.version
    )


def test_append_rejects_schema_or_partitioning_mismatch(spark, lake):
    df = create_df(spark, "part string, n int", [("a", 1)])
    table = lake.table("t", partition_by="part").replace(df)
    with pytest.raises(ValueError):
        table.append(df.withColumn("n", lit("text")))
    with pytest.raises(ValueError):
        lake.table("t").append(df)


def test_table_resolves_latest_version(lake):
    for version in range(20):
        assert lake.table("t").version == version
        lake.table("t").empty("id bigint")


def test_transient_steps_remove_only_their_own_files(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    retained_file = get_first_input_file(materialize(spark.range(1)))
    with transient_steps():
        (transient_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(1)))
        )
        assert transient_file.exists()
    assert retained_file.exists() and not transient_file.exists()


def test_lease_from_killed_run_expires(lake):
    lease_file = Path(lake.root, "_runs", "job", "killed")
    lease_file.parent.mkdir(parents=True)
    lease_file.touch()
    with pytest.raises(AlreadyRunningError), exclusive_run(lake, "job"):
        pass
    os.utime(lease_file, (0, time.time() - 600))
    with exclusive_run(lake, "job"):
        pass


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_path(mock_spark, "step")
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert new_work_path(mock_spark, "step").startswith("hdfs:///shared/step-")


def test_likes_are_partitioned_evenly_by_user_id(spark, lake, tmp_path):
    created_at = datetime(2024, 5, 1)
    likes = [
        dict(id=i, user_id=i // 2 * 4, track_id=i, created_at=created_at if i else None)
        for i in range(1200)
    ]
    input_dir = write_parquet_tables(
        tmp_path, track_likes=[*likes, dict(id=-1, user_id=1), dict(id=-2, track_id=1)]
    )

    first_run, second_run = (
        to_sorted_tuples(partition_likes_by_user(spark, input_dir, lake.root))
        for _ in range(2)
    )

    assert first_run == second_run
    assert {row[:4] for row in first_run} == {
        (*list(like.values())[:3], like["created_at"] or EXPORT_TIME) for like in likes
    }
    user_partitions = {(user, partition) for _, user, _, _, partition in first_run}
    users_per_partition = Counter(partition for _, partition in user_partitions)
    assert len(user_partitions) == 600 and all(
        0.15 < users_per_partition[partition] / 600 < 0.35 for partition in range(4)
    )
    quarantined_df = (
        lake.quarantine("likes_by_user").read().select("id", "broken_rules")
    )
    assert_rows_match(
        quarantined_df, [(-1, ["track_id_missing"]), (-2, ["user_id_missing"])]
    )


def test_listens_in_range_are_copied_or_quarantined(spark, awkward, lake):
    copied_count = partition_listens_by_year(spark, awkward, lake.root).count()
    timestamps = [
        row["listened_at"] for row in read_exported_rows(awkward, "listening_history")
    ]
    quarantined_count = lake.quarantine("listens_by_year").read().count()
    assert quarantined_count and copied_count + quarantined_count == sum(
        1 for t in timestamps if t and 2023 <= t.year <= 2025
    )


def test_each_lookup_prunes_to_one_partition(spark, awkward, lake):
    results_df = pruned_partition_reads(spark, awkward, lake.root, user_id=1)
    expected = to_sorted_tuples(results_df)
    likes_table = lake.table("partitioned/track_likes")
    corrupt_partitions_except(
        likes_table, f"={read_equal(likes_table, 1).first().partition_no}"
    )
    corrupt_partitions_except(lake.table("partitioned/listening_history"), "=2024")
    corrupt_partitions_except(lake.table("partitioned/tracks"), "=rock")

    assert {row[0] for row in expected} == {"year_2024", "genre_rock", "user_1"}
    assert to_sorted_tuples(results_df.select("*")) == expected


def test_reads_by_id_scan_only_matching_shard(spark, lake, tmp_path):
    input_dir = write_parquet_tables(
        tmp_path, tracks=[dict(id=i, title="t") for i in (0, 2, 500, 501, 1000)]
    )
    sharded_df = shard_tracks_by_id(spark, input_dir, lake.root)
    assert_rows_match(
        sharded_df.select("id", "shard"), [(2, 1), (500, 1), (501, 2), (1000, 2)]
    )
    assert_rows_match(lake.quarantine("track_shards").read().select("id"), [(0,)])

    sharded_table = lake.table("track_shards")
    corrupt_partitions_except(sharded_table, "shard=1")
    assert get_stored_layout(sharded_table).bounds == [1, 501, 1001]
    assert_rows_match(read_equal(sharded_table, 500).select("id"), [(500,)])
    assert_rows_match(read_between(sharded_table, -5, 501).select("id"), [(2,), (500,)])
    assert read_between(sharded_table, 2000, 3000).isEmpty()


def test_sorted_files_cover_disjoint_ranges_despite_skew(spark, lake):
    df = spark.range(8000).withColumn(
        "plays", when(col("id") < 4000, 0).otherwise(F.abs(F.hash("id")))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table = write_sorted(lake, "t", df, ["plays", "id"], bloom=["id"])
    plays_per_file = [
        pq.ParquetFile(file).read()["plays"].to_pylist()
        for file in Path(table.folders()[0]).glob("part-*")
    ]
    all_plays = [
        value
        for values in sorted(plays_per_file, key=lambda v: (v[0], v[-1]))
        for value in values
    ]
    assert max(map(len, plays_per_file)) < 2000
    assert all_plays == sorted(all_plays)


def test_lookups_use_data_skipping_on_clustered_tables_and_indexes(
    spark, lake, tmp_path
):
    tracks = [
        dict(
            id=i,
            title=f"w{i}",
            play_count=i * 7919 % 4000,
            artist_id=2 * i,
            tags=[f"t{i}"],
        )
        for i in range(4000)
    ]
    input_dir = write_parquet_tables(tmp_path, tracks=tracks)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for job in (clustered_track_lookups, track_search_terms, attribute_postings):
            job(spark, input_dir, lake.root)
    lookups = [
        ("tracks_clustered", "play_count > 3900"),
        ("tracks_clustered", "artist_id = 4000"),
        ("track_term_index", "term = 'w2000'"),
        ("track_attribute_index", "attribute = 'tag' AND value = 't2000'"),
    ]
    for table_name, condition in lookups:
        assert (
            0
            < count_scanned_rows(lake.read(table_name).filter(condition))
            < len(tracks) / 3
        ), condition


def test_footprint_matches_files_on_disk(spark, data_dir, lake):
    footprint_df = table_footprint(spark, data_dir, lake.root)

    def get_expected_footprint(table_name):
        file_sizes = [
            file.stat().st_size
            for file in Path(lake.root, "columnar", table_name).rglob("part-*")
        ]
        return (
            table_name,
            len(read_exported_rows(data_dir, table_name)),
            len(file_sizes),
            sum(file_sizes),
        )

    assert_rows_match(
        footprint_df,
        map(get_expected_footprint, ["listening_history", "tracks", "track_comments"]),
    )
