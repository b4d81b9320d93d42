"""Synthetic sale requests for load tests and demos."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import format_timestamp

# Inclusive ranges of the generated values.
USER_ID_RANGE = (1, 100)
STORE_ID_RANGE = (1, 5)
AMOUNT_CENTS_RANGE = (1_000, 50_000)
ITEM_ID_RANGE = (1, 50)
QUANTITY_RANGE = (1, 5)
ITEM_NAME, ITEM_PRICE = "Widget", 10.0

# The body of an invalid request: one field has the wrong type, and the others are missing.
INVALID_BODY = '{"user_id": 123}'


def generate_requests(
    spark: SparkSession,
    count: int = 1,
    invalid_count: int = 0,
    seed: int = 0,
    first_id: int = 0,
) -> DataFrame:
    """Generate ``count`` valid ``sale_requests`` rows, then ``invalid_count`` invalid ones, with the current timestamp.

    Values are hashes of the seed and the request id, so they depend on neither partitioning nor retries.
    """
    ids_df = spark.range(first_id, first_id + count + invalid_count)
    return _build_requests(
        ids_df,
        F.col("id"),
        F.current_timestamp(),
        F.col("id") >= first_id + count,
        seed,
    )


def generate_request_stream(
    spark: SparkSession,
    rows_per_second: int,
    invalid_fraction: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Generate an unbounded stream of synthetic sale requests."""
    rate_df = (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
    is_invalid = (
        _hash_to_range(F.col("value"), seed, "defect", (0, 999_999))
        < invalid_fraction * 1_000_000
    )
    return _build_requests(
        rate_df, F.col("value"), F.col("timestamp"), is_invalid, seed
    )


def _build_requests(
    df: DataFrame, request_id: Column, now: Column, is_invalid: Column, seed: int
) -> DataFrame:
    def build_id(prefix: str, bounds: tuple[int, int]) -> Column:
        return F.concat(
            F.lit(prefix),
            _hash_to_range(request_id, seed, prefix, bounds).cast("string"),
        )

    item = F.struct(
        build_id("item_", ITEM_ID_RANGE).alias("item_id"),
        F.lit(ITEM_NAME).alias("name"),
        F.lit(ITEM_PRICE).alias("price"),
        _hash_to_range(request_id, seed, "quantity", QUANTITY_RANGE).alias("quantity"),
    )
    sale = F.struct(
        build_id("user_", USER_ID_RANGE).alias("user_id"),
        _deterministic_uuid(request_id, seed).alias("transaction_id"),
        format_timestamp(now).alias("timestamp"),
        build_id("store_LDN_", STORE_ID_RANGE).alias("store_id"),
        (_hash_to_range(request_id, seed, "amount", AMOUNT_CENTS_RANGE) / 100).alias(
            "total_amount"
        ),
        F.array(item).alias("items"),
    )
    return df.select(
        request_id.alias("request_id"),
        now.alias("received_at"),
        F.lit("load_generator").alias("sender"),
        F.when(is_invalid, INVALID_BODY).otherwise(F.to_json(sale)).alias("body"),
    )


def _hash_to_range(
    request_id: Column, seed: int, salt: str, bounds: tuple[int, int]
) -> Column:
    low, high = bounds
    return (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), request_id), F.lit(high - low + 1))
        + low
    )


def _deterministic_uuid(request_id: Column, seed: int) -> Column:
    """Format the MD5 digest of the seed and request id as a version 4 UUID."""
    digest = F.md5(F.concat_ws("/", F.lit(seed), request_id))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
    )
