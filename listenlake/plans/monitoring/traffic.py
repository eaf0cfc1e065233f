"""Aggregations over a web server's request log and a sales ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    lpad,
    struct,
    try_divide,
)

from listenlake.functions.dates import month_key, subtract_months, timestamp
from listenlake.functions.numbers import finite_or_null
from listenlake.operators.merge import union_all
from listenlake.sources.lake import Lake, Table

_STATUS_CLASSES = (2, 4, 5)


def build_request_report(log: DataFrame, clients: int = 10) -> DataFrame:
    """Summarise a log of (logged_at, client, url, status, size) as (section, item, requests, figure) rows.

    top_client: the clients with the most requests. status_share: the percentage of 2xx, 4xx and 5xx responses.
    top_url: the most requested URL and its mean size. peak_error_hour: the hour of day with the most 5xx responses.
    """
    null_metric = lit(None).cast("double")
    hour = lpad(F.hour("logged_at").cast("string"), 2, "0")
    sections = {
        "top_client": _top_k_by_requests(log, col("client"), clients, null_metric),
        "status_share": _compute_status_shares(log),
        "top_url": _top_k_by_requests(log, col("url"), 1, avg("size")),
        "peak_error_hour": _top_k_by_requests(
            log.filter(_is_in_status_class(5)), hour, 1, null_metric
        ),
    }
    return union_all(
        df.select(lit(name).alias("section"), "*") for name, df in sections.items()
    )


def aggregate_trailing_sales(
    sales: DataFrame, months: int = 1, dates: DataFrame | None = None
) -> DataFrame:
    """Return one row of totals for sales (sale_date, quantity, price) within `months` months of the latest sale.

    The period start is computed first, from `dates` if given as a cheaper source of the same sale dates. It is
    then used as a literal, so the filter is pushed down to the scan, ahead of any upstream joins.
    """
    (start,) = (
        (sales if dates is None else dates)
        .agg(subtract_months(F.max("sale_date"), months))
        .first()
    )
    period_start = timestamp(start) if start else lit(None).cast("timestamp_ntz")
    return sales.filter(col("sale_date") >= period_start).agg(
        period_start.alias("period_start"),
        count("*").alias("sale_count"),
        F.sum(finite_or_null(col("quantity"))).alias("quantity_sum"),
        F.round(F.sum(finite_or_null(col("quantity") * col("price"))), 2).alias(
            "revenue"
        ),
    )


def sales_ledger(lake: Lake) -> Table:
    """Return the sales table, partitioned by month. Sales arrive in time order, so writes need no shuffle."""
    return lake.table(
        "sales_ledger",
        partition_by=month_key("sale_date"),
        options={"compression": "zstd"},
    )


def aggregate_trailing_ledger_sales(ledger: Table, months: int = 1) -> DataFrame:
    """Run `aggregate_trailing_sales` on a `sales_ledger`, reading only its latest `months` + 1 partitions."""
    month_keys = sorted(
        int(value) for value in ledger.partition_values() if value.isdigit()
    )
    return aggregate_trailing_sales(
        ledger.read_partitions(month_keys[-months - 1 :]),
        months,
        ledger.read_partitions(month_keys[-1:]),
    )


def _is_in_status_class(status_class: int) -> Column:
    return col("status").between(status_class * 100, status_class * 100 + 99)


def _top_k_by_requests(
    log: DataFrame, group_key: Column, k: int, metric: Column
) -> DataFrame:
    counts = log.groupBy(group_key.alias("item")).agg(
        count("*").alias("requests"), metric.alias("figure")
    )
    return counts.orderBy(desc("requests"), asc_nulls_last("item")).limit(k)


def _compute_status_shares(log: DataFrame) -> DataFrame:
    def build_share_struct(status_class: int) -> Column:
        requests = count_if(_is_in_status_class(status_class))
        percent = try_divide(requests * 100, count("*"))
        return struct(
            lit(f"{status_class}xx").alias("item"),
            requests.alias("requests"),
            percent.alias("figure"),
        )

    return log.agg(
        array(*map(build_share_struct, _STATUS_CLASSES)).alias("shares")
    ).select(inline("shares"))
