"""Generate synthetic sales data of any size on the executors, for storage sizing and query benchmarks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, timestamp_add, xxhash64

from listenlake.functions.dates import timestamp

# Categories, products and customers are assigned to sales round-robin.
_CATEGORIES = ["Electronics", "Clothing", "Food", "Books"]
_NUM_PRODUCTS = 1_000
_NUM_CUSTOMERS = 50_000


def generate_sales_series(
    spark: SparkSession,
    num_rows: int,
    start: datetime = datetime(2024, 1, 1),
    seed: int = 0,
) -> DataFrame:
    """Generate one sale per minute from `start`.

    Quantities and prices are derived from hashes, so they don't depend on partitioning.
    """

    def round_robin_index(cardinality: int) -> Column:
        return pmod("id", lit(cardinality))

    def hash_bucket(salt: str, num_buckets: int) -> Column:
        return pmod(xxhash64("id", lit(salt), lit(seed)), lit(num_buckets))

    return spark.range(num_rows).select(
        timestamp_add("MINUTE", "id", timestamp(start)).alias("sale_date"),
        round_robin_index(_NUM_PRODUCTS).alias("product_id"),
        lit(_CATEGORIES)[round_robin_index(len(_CATEGORIES))].alias("category"),
        (hash_bucket("quantity", 10) + 1).cast("int").alias("quantity"),
        (hash_bucket("cents", 10_000) / 100).alias("price"),
        round_robin_index(_NUM_CUSTOMERS).alias("customer_id"),
    )
