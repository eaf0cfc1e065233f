import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from listenlake.llm.queries import document_shards
from listenlake.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.samples import check_and_collect, documents
from tests.support import read_exported_rows


def collect_shard_assignments(spark, *weight_configs) -> list:
    return (
        spark.range(20_000)
        .select(*[rendezvous_shard(col("id"), weights) for weights in weight_configs])
        .collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(
        row[0] for row in collect_shard_assignments(spark, [1, 0, 3, 0.5, 0.5])
    )
    assert [counts[shard] / 20_000 for shard in range(5)] == pytest.approx(
        [0.2, 0, 0.6, 0.1, 0.1], rel=0.06
    )


def test_resharding_moves_rows_only_to_or_from_changed_shard(spark):
    rows = collect_shard_assignments(
        spark, [1] * 16, [1] * 17, [2] + [1] * 15, [0] + [1] * 15
    )
    target_shards = [
        after_add for before, after_add, _, _ in rows if after_add != before
    ]
    assert set(target_shards) == {16} and len(target_shards) == pytest.approx(
        20_000 / 17, rel=0.1
    )
    assert {
        after_reweight
        for before, _, after_reweight, _ in rows
        if after_reweight != before
    } == {0}
    assert {
        before for before, _, _, after_remove in rows if after_remove != before
    } == {0}


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(lit(1), weights)


def test_slots_are_contiguous_with_duplicate_and_null_keys(spark, tmp_path):
    rows = (
        [(key, "text") for key in range(600)]
        + [(7, "text")] * 600
        + [(None, None)] * 300
    )
    sharded_df = assign_shards(documents(spark, rows), [1, 2, 1])
    assignments = check_and_collect(sharded_df, "doc_id", "shard", "slot")
    shard_sizes = Counter(shard for _, shard, _ in assignments)
    assert (
        len(assignments) == len(rows) and len({row[:2] for row in assignments}) == 601
    )
    assert sorted(row[1:] for row in assignments) == [
        (shard, slot) for shard in range(3) for slot in range(shard_sizes[shard])
    ]

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=100)
    assert (
        check_and_collect(
            spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard", "slot"
        )
        == assignments
    )
    second_part_df = spark.read.parquet(str(tmp_path / "shards/shard=1/part=1"))
    assert [row.slot for row in second_part_df.collect()] == list(range(100, 200))


def test_write_shards_preserves_existing_part_column(spark, tmp_path):
    docs_df = documents(spark, [(1, "text")]).withColumn("Part", lit("preface"))
    write_shards(assign_shards(docs_df, [1]), str(tmp_path / "shards"))
    assert check_and_collect(
        spark.read.parquet(str(tmp_path / "shards")), "Part", "part_"
    ) == [("preface", 0)]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), [1, 1]).collect() == []


def test_document_shards_query(spark, typical):
    actual = document_shards(spark, typical).collect()
    texts_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in read_exported_rows(typical, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in sorted(texts_by_id.items())
    ]
    assert sorted(row[:4] for row in actual) == expected
    assert {row.shard for row in actual} == set(range(16))
    assert all(row.grown_shard in (row.shard, 16) for row in actual)
