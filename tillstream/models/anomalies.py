"""Score sales for anomalies against store and buyer baselines.

Log amounts and log basket sizes are compared with the mean and variance per store and per buyer, and time of day
with the store's hourly sales distribution. Every profile uses the chain-wide profile as a prior, so new stores and
first-time buyers fall back to the chain baseline. Scores can be interpreted like z-scores.

Profiles store only sums, aggregated by UTC arrival date. Each sale is scored against earlier dates only, so an
outlier cannot distort its own baseline, and scores are independent of later sales and of batch boundaries.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.columns import is_finite, evaluate_once
from tillstream.operators.joins import (
    join_narrow_lookup,
    salted_join,
    salt_count_by_frequency,
)
from tillstream.operators.sales import with_event_time
from tillstream.sinks.daily import DAY_COLUMN
from tillstream.sources.tables import stream_table
from tillstream.workspace import Workspace

ALERT_THRESHOLD = 4.5

SCORED_SALE_SCHEMA = (
    f"{schemas.LOG_POSITION_SCHEMA}, transaction_id string, store_id string, user_id string, total_amount float, "
    "amount_score double, basket_score double, time_score double, score double, reason string, is_alert boolean"
)

_METRICS = ["amount", "basket"]
_STATISTICS = ["count", "sum", "squares"]
_HOUR_COLUMNS = [f"hour_{hour}" for hour in range(24)]
# Weight of the chain-wide prior, as a pseudo-count of sales added to each store or buyer profile.
_PRIOR_SALES = 10
_MIN_STDDEV = 0.1


def sale_anomaly_scores(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Maintain store and buyer profiles and score each incoming sale on amount, basket size and time of day.

    ``reason`` names the highest of the three component scores. A component is null if its input is missing or it has
    no history from earlier dates. A NaN or infinite amount always raises an alert with reason 'not_finite'.
    """
    work = Workspace.of_job(spark, "sale_anomaly_scores", work)
    scores = work.daily_table("sale_scores", SCORED_SALE_SCHEMA)
    entities = [
        ("buyer", "user_id", _metric_increments()),
        ("store", "store_id", _metric_increments() | _hour_increments()),
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with work.scratch() as scratch:
            sales, daily_profiles = scratch.save("sales", scores.unseen(batch)), {}
            for entity, key, increments in entities:
                daily_profiles[entity] = _update_profiles(
                    sales, key, increments, work, batch_id
                )
            for entity, key, _ in entities:
                history = scratch.save(
                    entity,
                    _aggregate_prior_dates(daily_profiles[entity], [key], entity),
                )
                salt_count = salt_count_by_frequency(history, [key, "date"], "sales")
                sales = salted_join(
                    sales,
                    history.drop("sales"),
                    [key, "date"],
                    F.col("offset_no"),
                    salt_count,
                )
            chain_profile = _sum_columns(
                [*_metric_increments(), *_HOUR_COLUMNS],
                daily_profiles["store"].groupBy("date"),
            )
            history = scratch.save(
                "chain", _aggregate_prior_dates(chain_profile, [], "chain")
            )
            scores.insert(
                _score_sales(
                    join_narrow_lookup(sales, history, ["date"], F.col("offset_no"))
                )
            )

    # Files are not ordered by time, so the backlog must be read in one batch for each date's history to be complete.
    records = stream_table(spark, data_dir, "purchase_events", whole_backlog=True)
    work.for_each_batch("sale_scores", _extract_metrics(records), process_batch)
    return scores.read().drop(DAY_COLUMN)


def _extract_metrics(sales: DataFrame) -> DataFrame:
    """Replace item and time columns with metrics. Refunds use absolute values, so they match the original sale."""
    units = F.aggregate(
        "items.quantity",
        F.lit(0.0),
        lambda acc, quantity: acc + F.abs(F.zeroifnull(quantity) * 1.0),
    )
    metrics = {
        "amount": F.when(
            is_finite(F.col("total_amount")), F.log1p(F.abs("total_amount"))
        ),
        "basket": F.log1p(units),
        "hour": F.hour("event_time"),
        "date": F.to_date("appended_at"),
    }
    return (
        with_event_time(sales)
        .withColumns(metrics)
        .drop("items", "timestamp", "event_time")
    )


def _metric_increments() -> dict[str, Column]:
    """Return expressions for one sale's contribution to each profile statistic."""
    increments = {"sales": F.lit(1.0)}
    for metric in _METRICS:
        for power, stat in enumerate(_STATISTICS):
            increments[f"{metric}_{stat}"] = F.zeroifnull(F.col(metric) ** power)
    return increments


def _hour_increments() -> dict[str, Column]:
    return {
        name: F.col("hour").eqNullSafe(hour).cast("double")
        for hour, name in enumerate(_HOUR_COLUMNS)
    }


def _update_profiles(
    sales: DataFrame,
    key: str,
    increments: dict[str, Column],
    work: Workspace,
    batch_id: int,
) -> DataFrame:
    """Upsert a batch into the profile sums keyed by ``key`` and date, and return the updated table."""
    updates = sales.select(
        key, "date", *(value.alias(name) for name, value in increments.items())
    )
    profiles = work.keyed_table(
        f"profiles_by_{key}",
        updates.schema,
        [key, "date"],
        partial(_sum_columns, list(increments)),
    )
    profiles.upsert(updates, batch_id)
    return profiles.read()


def _sum_columns(sums: list[str], rows: GroupedData) -> DataFrame:
    return rows.agg(*(F.sum(name).alias(name) for name in sums))


def _aggregate_prior_dates(daily: DataFrame, keys: list[str], entity: str) -> DataFrame:
    """Return each date's ``sales`` count, with cumulative sums over all earlier dates in a struct named ``entity``."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = (
        F.sum(name).over(window).alias(name)
        for name in daily.columns
        if name not in (*keys, "date", "sales")
    )
    return daily.select(*keys, "date", "sales", F.struct(*sums).alias(entity))


def _score_sales(sales: DataFrame) -> DataFrame:
    """Add the three component scores, the combined ``score``, its main ``reason`` and ``is_alert``."""
    distances = {
        name: (_squared_distance(name, "store") + _squared_distance(name, "buyer")) / 2
        for name in _METRICS
    }
    scored = sales.withColumns(
        {f"{name}_score": F.sqrt(distance) for name, distance in distances.items()}
    )
    components = {name: F.col(f"{name}_score") for name in [*_METRICS, "time"]}
    highest = F.greatest(
        *(
            F.struct(column.alias("score"), F.lit(name).alias("name"))
            for name, column in components.items()
        )
    )
    score = F.sqrt(sum(F.zeroifnull(column) ** 2 for column in components.values()))
    not_finite = is_finite(F.col("total_amount")).eqNullSafe(False)
    reason = F.when(not_finite, "not_finite").when(
        highest["score"].isNotNull(), highest["name"]
    )
    result_columns = {
        "score": score,
        "reason": reason,
        "is_alert": not_finite | (score >= ALERT_THRESHOLD),
    }
    return scored.withColumn("time_score", _hour_rarity()).withColumns(result_columns)


def _squared_distance(metric: str, entity: str) -> Column:
    """Return the squared z-score of ``metric`` against the entity's earlier sales, smoothed with the chain prior."""

    def with_prior(stat: str) -> Column:
        prior = _PRIOR_SALES * F.try_divide(
            f"chain.{metric}_{stat}", f"chain.{metric}_count"
        )
        return F.zeroifnull(f"{entity}.{metric}_{stat}") + prior

    count, total, sum_squares = map(with_prior, _STATISTICS)
    variance = F.greatest(
        sum_squares / count - (total / count) ** 2, F.lit(_MIN_STDDEV**2)
    )
    return (F.col(metric) - total / count) ** 2 / variance


def _hour_rarity() -> Column:
    """Score the sale's hour against the store's busiest as a Gaussian-equivalent z-score, ``sqrt(2 * ln(peak / count))``.

    Chain-wide counts use add-one smoothing so that no hour has zero probability.
    """

    def with_prior(chain_counts: Column) -> Column:
        store_counts = F.array(
            *(F.zeroifnull(f"store.{hour}") for hour in _HOUR_COLUMNS)
        )
        weight = _PRIOR_SALES / F.aggregate(
            chain_counts, F.lit(0.0), lambda acc, count: acc + count
        )
        return evaluate_once(
            weight,
            lambda w: F.zip_with(
                store_counts, chain_counts, lambda count, prior: count + w * prior
            ),
        )

    smoothed_counts = evaluate_once(
        F.array(*(F.col(f"chain.{hour}") + 1 for hour in _HOUR_COLUMNS)), with_prior
    )
    return evaluate_once(
        smoothed_counts,
        lambda counts: F.sqrt(2 * F.log(F.array_max(counts) / counts[F.col("hour")])),
    )
