"""Many-to-one joins that handle skewed join keys, including nulls."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from listenlake.session import materialize, get_shuffle_partitions

# A skewed key is split into salt buckets of at most a quarter of an average shuffle partition.
_SALTS_PER_PARTITION = 4

# Fraction of rows sampled to estimate key frequencies. The estimates only guide salting; all rows are joined.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 4

# Hot keys are broadcast, so their number is capped. Joining their rows separately requires extra scans, which is
# only worthwhile if they cover a large enough fraction of the rows.
_MAX_HOT_KEYS = 100_000
_MIN_HOT_KEY_FRACTION = 0.15


class Lookup(NamedTuple):
    """A lookup table with at most one row per key, along with its join keys and join type."""

    table: DataFrame
    keys: Sequence[str]
    how: str


def optional(table: DataFrame, *keys: str) -> Lookup:
    """Define a left join: add the table's columns, with nulls for unmatched rows."""
    return Lookup(table, keys, "left")


def required(table: DataFrame, *keys: str) -> Lookup:
    """Define an inner join: add the table's columns and drop unmatched rows."""
    return Lookup(table, keys, "inner")


def present_in(table: DataFrame, *keys: str) -> Lookup:
    """Define a left semi join: keep only matched rows."""
    return Lookup(table.select(*keys), keys, "left_semi")


def absent_from(table: DataFrame, *keys: str) -> Lookup:
    """Define a left anti join: keep only unmatched rows, including those with a null key."""
    return Lookup(table.select(*keys), keys, "left_anti")


def select_with_join_key(
    table: DataFrame, key: str, *columns: str, **renamed_columns: str
) -> DataFrame:
    """Select `id` aliased to the join key `key`, plus `columns` and any `new_name="column"` aliases."""
    aliases = [col(column).alias(name) for name, column in renamed_columns.items()]
    return table.select(col("id").alias(key), *columns, *aliases)


def join_lookups(
    df: DataFrame,
    *lookups: Lookup,
    row_id: str | Sequence[str] = "id",
    costly: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to each lookup table on its join keys, which must have the same names on both sides.

    Tables within the broadcast threshold are broadcast. For larger tables, `df` is first sampled to detect
    skewed keys. Rows with those keys are salted with a hash of `row_id`, and the matching lookup row is
    replicated for each salt. The salt is deterministic, so retried tasks partition rows the same way.
    Adaptive query execution is not enough: it doesn't split a skewed join whose side ends in an aggregation.
    Two consecutive large left or inner lookups share one shuffle of `df` if the second's keys extend the first's.

    Sampling scans `df` a second time. Set `costly` to materialize it first instead of computing it twice.
    Pass a precomputed `sample` of its join keys to skip the extra scan.
    """
    strategies = [_choose_join_strategy(lookup.table) for lookup in lookups]
    shuffle_keys = {
        index: lookup.keys
        for index, lookup in enumerate(lookups)
        if strategies[index] != "broadcast"
    }
    if shuffle_keys and costly:
        df = materialize(df)
    skewed_keys = (
        _find_skewed_keys(_sample(df) if sample is None else sample, shuffle_keys)
        if shuffle_keys
        else {}
    )
    id_columns = [row_id] if isinstance(row_id, str) else row_id
    for step in _plan_join_steps(lookups, shuffle_keys):
        step_lookups = [lookups[index] for index in step]
        step_skew = [skewed_keys.get(index, {}) for index in step]
        if len(step) == 2:
            df, *step_lookups = _copartition_lookups(
                df, *step_lookups, *step_skew, id_columns
            )
        elif step_skew[0]:
            df, *step_lookups = _salt_join_inputs(
                df, *step_lookups, *step_skew, id_columns
            )
        for index, (table, keys, how) in zip(step, step_lookups):
            df = df.join(
                table.hint(strategies[index]) if strategies[index] else table,
                list(keys),
                how,
            )
        df = df.drop("_salt")
    return df


def join_lookups_with_hot_keys(
    df: DataFrame, *lookups: Lookup, row_id: str | Sequence[str] = "id"
) -> DataFrame:
    """Join like `join_lookups`, but avoid the last lookup's shuffle for rows with one of its hot keys.

    Those rows are joined separately to the hot-key subset of the table, which is kept small enough to broadcast
    regardless of table size. Other lookups that include these join keys are split the same way, so none of their
    rows is shuffled in both branches. `df` is scanned three times and should be cheap to compute.
    """
    *other_lookups, last_lookup = lookups
    if fits_broadcast(last_lookup.table):
        return join_lookups(df, *lookups, row_id=row_id)
    sample = materialize(
        _sample(df).select(sorted({key for lookup in lookups for key in lookup.keys}))
    )
    hot_df = _select_hot_key_rows(last_lookup, sample)
    if hot_df is None:
        return join_lookups(df, *lookups, row_id=row_id, sample=sample)

    def join_subset(filter_join_type: str, last_table: DataFrame) -> DataFrame:
        def filter_rows(input_df: DataFrame) -> DataFrame:
            return input_df.join(
                broadcast(hot_df.select(*last_lookup.keys)),
                list(last_lookup.keys),
                filter_join_type,
            )

        filtered_lookups = [
            Lookup(
                filter_rows(table) if {*last_lookup.keys} <= {*keys} else table,
                keys,
                how,
            )
            for table, keys, how in other_lookups
        ]
        return join_lookups(
            filter_rows(df),
            *filtered_lookups,
            last_lookup._replace(table=last_table),
            row_id=row_id,
            sample=sample,
        )

    return join_subset("left_semi", hot_df).unionByName(
        join_subset("left_anti", last_lookup.table)
    )


def join_children(
    parents_df: DataFrame,
    children_df: DataFrame,
    key: str,
    *,
    row_id: str | Sequence[str],
    orphans: bool = False,
) -> DataFrame:
    """Left join parents to their children, handling skewed parent keys. Set `orphans` for a full outer join."""
    matched_df = join_lookups(
        children_df, (optional if orphans else required)(parents_df, key), row_id=row_id
    )
    unmatched_parents_df = parents_df.join(
        children_df.select(key).distinct(), key, "left_anti"
    )
    return matched_df.unionByName(unmatched_parents_df, allowMissingColumns=True)


def with_child_count(
    parents_df: DataFrame, children_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add each parent's child count, or 0 if it has none. Children are aggregated before the join."""
    counts_df = children_df.groupBy(key).agg(count("*").alias(name))
    return parents_df.join(counts_df, key, "left").fillna(0, [name])


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table is small enough for `join_lookups` to broadcast."""
    return _choose_join_strategy(table) == "broadcast"


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` if it is estimated too large to broadcast, so it is computed once and its size is known."""
    return df if fits_broadcast(df) else materialize(df)


def _choose_join_strategy(table: DataFrame) -> str | None:
    """The join hint that the table's size allows, measured against `spark.sql.autoBroadcastJoinThreshold`.

    If all of it fits, it is broadcast. If each partition does, it is hashed, which spares sorting the rows.
    Otherwise there is no hint, and Spark sorts both sides, which can spill. Spark sizes a join as the product
    of its sides, but a lookup table doesn't multiply its inputs, so the bytes that it reads count if fewer.
    """
    spark = table.sparkSession
    plan = table._jdf.queryExecution().optimizedPlan()
    scans = plan.collectLeaves()
    bytes_read = sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )
    estimated_bytes = min(bytes_read, plan.stats().sizeInBytes())
    broadcast_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    if estimated_bytes <= broadcast_threshold:
        return "broadcast"
    return (
        "shuffle_hash"
        if estimated_bytes <= broadcast_threshold * get_shuffle_partitions(spark)
        else None
    )


def _sample(df: DataFrame) -> DataFrame:
    return df.sample(_SAMPLE_FRACTION, seed=0)


def _select_hot_key_rows(lookup: Lookup, sample: DataFrame) -> DataFrame | None:
    """Return the lookup rows for the most frequent keys in `sample`, or None if they cover too few rows.

    The result is materialized so that every task splits on the same keys and the broadcast check uses its actual size.
    """
    table, keys, _ = lookup
    broadcast_threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    max_keys = min(
        broadcast_threshold // table._jdf.schema().defaultSize(), _MAX_HOT_KEYS
    )
    if max_keys < 1:
        return None
    counts_df = sample.groupBy(*keys).agg(count("*").alias("_seen"))
    # Discount the first occurrence to correct for selection bias: a key is only a candidate if it was sampled.
    key_fraction = (col("_seen") - 1) / counts_df.agg(F.sum("_seen")).scalar()
    top_keys_df = (
        counts_df.orderBy(desc("_seen"), *keys)
        .limit(max_keys)
        .select(*keys, key_fraction.alias("_share"))
    )
    hot_df = materialize(table.join(broadcast(top_keys_df), list(keys)))
    hot_key_fraction = hot_df.agg(F.sum("_share")).first()[0] or 0
    return hot_df.drop("_share") if hot_key_fraction >= _MIN_HOT_KEY_FRACTION else None


def _find_skewed_keys(
    sample: DataFrame, keys: dict[int, Sequence[str]]
) -> dict[int, dict[int, list[int]]]:
    """Return the hashes of each lookup's skewed keys, grouped by the number of salts they need.

    A skewed key accounts for more than 1/`num_buckets` of the rows, so each lookup has fewer than `num_buckets`.
    """
    num_buckets = _SALTS_PER_PARTITION * get_shuffle_partitions(sample.sparkSession)
    key_hashes = [
        struct(lit(i).alias("lookup"), xxhash64(*keys[i]).alias("key_hash"))
        for i in keys
    ]
    counts_df = (
        sample.select(inline(array(*key_hashes)))
        .groupBy("lookup", "key_hash")
        .agg(count("*").alias("seen"))
    )
    bucket_size = counts_df.agg(F.sum("seen") / (len(keys) * num_buckets)).scalar()
    skewed_df = counts_df.filter(
        (col("seen") > bucket_size) & (col("seen") >= _MIN_SAMPLE_COUNT)
    )
    salt_exponent = ceil(log2(col("seen") / bucket_size))
    skewed_keys = defaultdict(lambda: defaultdict(list))
    for lookup_index, key_hash, exponent in skewed_df.select(
        "lookup", "key_hash", salt_exponent
    ).collect():
        skewed_keys[lookup_index][2**exponent].append(key_hash)
    return skewed_keys


def _plan_join_steps(
    lookups: Sequence[Lookup], shuffle_keys: dict[int, Sequence[str]]
) -> Iterator[range]:
    """Yield lookup indices in order, individually or in pairs that can share a shuffle.

    Semi and anti joins are never paired, because Spark pushes them below the shuffle.
    """
    pairable_keys = {
        index: set(keys)
        for index, keys in shuffle_keys.items()
        if lookups[index].how in ("left", "inner")
    }
    index = 0
    while index < len(lookups):
        can_share_shuffle = index in pairable_keys and pairable_keys[
            index
        ] < pairable_keys.get(index + 1, set())
        step = range(index, index + (2 if can_share_shuffle else 1))
        yield step
        index = step.stop


def _salt_join_inputs(
    df: DataFrame,
    lookup: Lookup,
    skewed_keys: dict[int, list[int]],
    row_id: Sequence[str],
) -> tuple[DataFrame, Lookup]:
    _, salt_count = _key_hash_and_salt_count(df, lookup.keys, skewed_keys)
    salted_df = df.withColumn("_salt", pmod(xxhash64(*row_id), salt_count).cast("int"))
    return salted_df, _repeated(lookup, sequence(lit(0), salt_count - 1))


def _copartition_lookups(
    df: DataFrame,
    coarse_lookup: Lookup,
    fine_lookup: Lookup,
    coarse_skewed_keys: dict[int, list[int]],
    fine_skewed_keys: dict[int, list[int]],
    row_id: Sequence[str],
) -> tuple[DataFrame, Lookup, Lookup]:
    """Co-partition `df` with both lookup tables, using the partition id as the salt.

    A skewed coarse key is distributed by the fine key, which avoids replicating its many rows in the fine table.
    A skewed fine key is further distributed by `row_id`. Partition ids are assigned explicitly, because Spark
    would shuffle again for a join with more keys than the hash partitioning used.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    coarse_hash, coarse_salt_count = _key_hash_and_salt_count(
        df, coarse_lookup.keys, coarse_skewed_keys
    )
    fine_hash, fine_salt_count = _key_hash_and_salt_count(
        df, fine_lookup.keys, fine_skewed_keys
    )

    def get_coarse_partition(bucket: Column) -> Column:
        return pmod(pmod(coarse_hash, num_partitions) + bucket, num_partitions).cast(
            "int"
        )

    def get_fine_partition(bucket: Column) -> Column:
        return get_coarse_partition(
            pmod(pmod(fine_hash, coarse_salt_count) + bucket, coarse_salt_count)
        )

    def repartition_lookup(
        lookup: Lookup, salt_count: Column, partitioner: Callable[[Column], Column]
    ) -> Lookup:
        replicated = _repeated(
            lookup,
            array_distinct(transform(sequence(lit(0), salt_count - 1), partitioner)),
        )
        return replicated._replace(
            table=replicated.table.repartitionById(num_partitions, "_salt")
        )

    salted_df = df.withColumn(
        "_salt", get_fine_partition(pmod(xxhash64(*row_id), fine_salt_count))
    )
    return (
        salted_df.repartitionById(num_partitions, "_salt"),
        repartition_lookup(coarse_lookup, coarse_salt_count, get_coarse_partition),
        repartition_lookup(fine_lookup, fine_salt_count, get_fine_partition),
    )


def _key_hash_and_salt_count(
    df: DataFrame, keys: Sequence[str], skewed_keys: dict[int, list[int]]
) -> tuple[Column, Column]:
    # Equal values of different types hash differently, so cast both sides to the key types of the sampled `df`.
    key_hash = xxhash64(*[col(key).try_cast(df.schema[key].dataType) for key in keys])
    return key_hash, coalesce(
        *[when(key_hash.isin(hashes), n) for n, hashes in skewed_keys.items()], lit(1)
    )


def _repeated(lookup: Lookup, salts: Column) -> Lookup:
    return Lookup(
        lookup.table.withColumn("_salt", explode(salts)),
        [*lookup.keys, "_salt"],
        lookup.how,
    )
