"""Skew-resistant set operations, ordered string aggregation and report grids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from listenlake.functions.numbers import integer_divide
from listenlake.operators.joins import join_lookups, required
from listenlake.operators.merge import union_all
from listenlake.operators.ordering import row_number, with_window_measures

_VALUES_PER_PIECE = 65_536
_HEADINGS_PER_PAGE = 1024


def flag_set_membership(keys: list[str], **sets: DataFrame) -> DataFrame:
    """Return each distinct key with a boolean membership column per set. Keys containing a null are dropped.

    Any union, intersection or difference of the sets can then be derived from a single shuffle.
    """
    tagged_df = union_all(
        df.select(*keys, lit(name).alias("_set")) for name, df in sets.items()
    )
    return (
        tagged_df.dropna()
        .groupBy(*keys)
        .agg(*[bool_or(col("_set") == name).alias(name) for name in sets])
    )


def sorted_concat(
    df: DataFrame, *, key: str, value: str, separator: str, name: str
) -> DataFrame:
    """Return (key, name) with each key's non-null values, including duplicates, concatenated in code point order.

    Duplicates are counted before the shuffle, and large groups are sorted and concatenated in chunks across
    tasks. The final task only concatenates those chunks; the result must fit in a single value.
    """
    non_null_df = df.filter(col(value).isNotNull())
    value_counts_df = non_null_df.groupBy(key, value).agg(
        count("*").cast("int").alias("_copies")
    )
    ranked_df = with_window_measures(
        value_counts_df,
        by=[key],
        order=[value],
        profile=non_null_df,
        _rank=row_number(),
    )

    def concat_ordered(order_column: str, text: Column) -> Column:
        sorted_values = sort_array(
            collect_list(struct(order_column, text.alias("text")))
        )
        return array_join(sorted_values["text"], separator).alias(name)

    repeated_value = array_join(array_repeat(value, "_copies"), separator)
    chunk_id = integer_divide(col("_rank"), lit(_VALUES_PER_PIECE)).alias("_piece")
    chunks_df = ranked_df.groupBy(key, chunk_id).agg(
        concat_ordered("_rank", repeated_value)
    )
    return chunks_df.groupBy(key).agg(concat_ordered("_piece", col(name)))


def build_report_grid(
    lines_df: DataFrame, headings_df: DataFrame, heading_key: str
) -> DataFrame:
    """Return one row per report cell, including empty cells, by pairing every line with every heading.

    This is a cross join intended for a small number of headings. Headings are bucketed into arrays of
    about `_HEADINGS_PER_PAGE` elements, so array size does not grow with the heading count.
    """
    num_pages = headings_df.count() // _HEADINGS_PER_PAGE + 1
    page_id = pmod(F.hash(heading_key), lit(num_pages)).alias("_page")
    pages_df = headings_df.groupBy(page_id).agg(
        collect_list(struct(*headings_df.columns)).alias("_headings")
    )
    replicated_df = lines_df.withColumn(
        "_page", explode(sequence(lit(0), lit(num_pages - 1)))
    )
    cells_df = join_lookups(
        replicated_df, required(pages_df, "_page"), row_id=lines_df.columns, costly=True
    )
    return cells_df.select(*lines_df.columns, inline("_headings"))
