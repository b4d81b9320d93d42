"""The models, judged on what they did not learn from and against simple rules of thumb."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import islice

import numpy as np
import pytest

from tests.support.brute_force import event_time, deduplicate_records
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.crashes import crash_after_writes
from tests.support.inputs import at, load, sale
from tillstream.models.anomalies import sale_anomaly_scores
from tillstream.models.forecast import store_revenue_forecast
from tillstream.models.recommendations import item_recommendations
from tillstream.models.segments import user_segments


def _has_finite_amount(row: dict) -> bool:
    return row["total_amount"] is not None and math.isfinite(row["total_amount"])


def _check_forecast(spark, data_dir) -> list[tuple[float, float, float]]:
    """Per store with 100 learning sales: the squared errors of the forecast, of last week and of the mean."""
    revenue = defaultdict(lambda: np.zeros((14, 24)))
    learned = Counter()
    for row in load(data_dir, "purchase_events"):
        time = event_time(row["timestamp"])
        day = (time.date() - date(2025, 3, 3)).days if time else -1
        if row["store_id"] is not None and _has_finite_amount(row) and 0 <= day <= 13:
            revenue[row["store_id"]][day, time.hour] += row["total_amount"]
            learned[row["store_id"]] += day < 13

    found, errors = defaultdict(list), []
    for store, *hour in collect_sorted_rows(store_revenue_forecast(spark, data_dir)):
        found[store].append(hour)
    assert found.keys() == (+learned).keys()
    for store, hours in found.items():
        starts, actual, forecast = zip(*hours)
        assert starts == tuple(datetime(2025, 3, 16, hour) for hour in range(24))
        assert actual == pytest.approx(revenue[store][13]) and all(
            0 <= each < math.inf for each in forecast
        )
        if learned[store] >= 100:
            guesses = np.array(forecast), revenue[store][6], revenue[store][:13].mean()
            errors.append(
                tuple(((guess - revenue[store][13]) ** 2).sum() for guess in guesses)
            )
    return errors


def test_forecast_covers_every_hour_of_every_known_store(spark, data_dir):
    _check_forecast(spark, data_dir)


def test_forecast_beats_last_week_and_the_mean_in_most_stores(spark, recorded):
    forecast, last_week, mean = np.array(
        _check_forecast(spark, str(recorded / "sf0.1"))
    ).T
    assert (
        len(forecast) >= 100
        and (forecast < last_week).mean() > 0.5
        and (forecast < mean).mean() > 0.5
    )


def test_forecast_ignores_sales_outside_the_learning_days(spark, inputs):
    inputs.add("purchase_events", sale(0, 10.0), sale(-86_400 + 3600, 30.0))
    before = collect_sorted_rows(
        store_revenue_forecast(spark, inputs.dir).drop("actual")
    )
    inputs.add("purchase_events", *(sale(days * 86_400, 999.0) for days in (-8, 6, 7)))
    assert (
        collect_sorted_rows(store_revenue_forecast(spark, inputs.dir).drop("actual"))
        == before
    )


def test_segments_are_compact_and_each_buyer_is_in_the_nearest(spark, data_dir):
    sales = defaultdict(list)
    for row in deduplicate_records(load(data_dir, "purchase_events")):
        if (
            row["user_id"] is not None
            and _has_finite_amount(row)
            and row["total_amount"] > 0
        ):
            sales[row["user_id"]].append((row["total_amount"], len(row["items"] or [])))
    result = user_segments(spark, data_dir)
    habits = [
        (user, len(own), np.sum(own, 0)[0], np.mean(own, 0)[1])
        for user, own in sales.items()
    ]
    assert_same_rows(result.drop("segment"), habits)
    if not habits:
        return

    found = np.array(collect_sorted_rows(result.drop("user_id")))
    points, segments = np.log1p(found[:, :3]), found[:, 3].astype(int)
    points = (points - points.mean(0)) / points.std(0)
    assert set(segments) == set(range(5))
    distances = np.array(
        [((points - points[segments == each].mean(0)) ** 2).sum(1) for each in range(5)]
    )
    own = distances[segments, np.arange(len(points))]
    assert (own <= distances.min(0)).mean() >= 0.95 and own.sum() <= (
        points**2
    ).sum() / 2


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_kinds_of_buyers_get_a_segment_each(spark, inputs, kinds):
    amounts = [1.0] * 300 + [float(kind) for kind in range(2, kinds + 1)]
    inputs.add(
        "purchase_events",
        *(sale(0, amount, user_id=f"user_{n}") for n, amount in enumerate(amounts)),
    )
    segments = set(
        collect_sorted_rows(user_segments(spark, inputs.dir), "spend", "segment")
    )
    assert len(segments) == len({segment for _, segment in segments}) == kinds


def _check_recommendations(spark, data_dir) -> tuple[int, int]:
    """The later purchases that the recommendations hit, and those that the bestsellers would."""
    earlier = defaultdict(set)
    later = defaultdict(set)
    for row in load(data_dir, "purchase_events"):
        purchases = earlier if row["appended_at"] < datetime(2025, 3, 14) else later
        for item in filter(None, row["items"] or []):
            if (
                None not in (row["user_id"], item["item_id"])
                and (item["quantity"] or 0) > 0
            ):
                purchases[row["user_id"]].add(item["item_id"])
    buyers = Counter(item for own in earlier.values() for item in own)
    bestsellers = sorted(buyers, key=lambda item: (-buyers[item], item))

    offers = defaultdict(list)
    hits = 0
    bestseller_hits = 0
    for user, place, item in collect_sorted_rows(item_recommendations(spark, data_dir)):
        offers[user].append(item)
        assert (
            user in earlier
            and place == len(offers[user])
            and item in buyers
            and item not in earlier[user]
        )
    for user, own in earlier.items():
        assert (
            len(set(offers[user]))
            == len(offers[user])
            == min(10, len(buyers) - len(own))
        )
        hits += len(later[user].intersection(offers[user]))
        bestseller_hits += len(
            later[user].intersection(
                islice((item for item in bestsellers if item not in own), 10)
            )
        )
    return hits, bestseller_hits


def test_every_buyer_gets_ten_new_items_or_all_that_are_left(spark, data_dir):
    _check_recommendations(spark, data_dir)


def test_hot_buyer_whose_ranks_fill_several_blocks_gets_what_is_left(
    spark, inputs, monkeypatch
):
    monkeypatch.setattr("tillstream.models.recommendations._BLOCK_RANKS", 10)
    bought = {
        "walk-ins": range(3, 60),
        "half": range(0, 60, 2),
        **{f"user_{item}": [item] for item in range(60)},
    }
    baskets = {
        user: [{"item_id": str(item), "quantity": 1} for item in items]
        for user, items in bought.items()
    }
    inputs.add(
        "purchase_events",
        *(sale(user_id=user, items=items) for user, items in baskets.items()),
    )
    _check_recommendations(spark, inputs.dir)


def test_recommendations_beat_the_bestsellers(spark, recorded):
    hits, bestseller_hits = _check_recommendations(spark, str(recorded / "sf0.01"))
    assert hits >= 1.3 * bestseller_hits


def test_every_record_gets_one_finite_score_and_few_alert(spark, data_dir):
    scores = sale_anomaly_scores(spark, data_dir).select("score", "is_alert").collect()
    assert len(scores) == len(deduplicate_records(load(data_dir, "purchase_events")))
    assert all(0 <= row.score < math.inf for row in scores)
    assert sum(row.is_alert for row in scores) <= 0.1 * len(scores)


def test_sales_are_judged_by_what_their_own_store_and_buyer_did_before(
    spark, inputs, work
):
    chance = random.Random(5)

    def usual(shop: str, name: str = "history", **changes) -> dict:
        amount = {"kiosk": 4, "jeweller": 900, "shipyard": 5e6}[shop] * chance.uniform(
            0.7, 1.4
        )
        return {
            **sale(
                chance.randrange(7200),
                amount,
                store_id=shop,
                user_id=shop,
                transaction_id=name,
            ),
            **changes,
        }

    inputs.add(
        "purchase_events",
        *(usual(shop) for shop in ["kiosk", "jeweller", "shipyard"] * 2000),
    )
    with crash_after_writes(2):
        sale_anomaly_scores(spark, inputs.dir, work)
    # The unusual sales are made up for the test.
    next_day = [
        usual("jeweller", "ring", total_amount=900.0),
        usual("shipyard", "yacht", total_amount=5e6),
        usual("kiosk", "ring at the kiosk", total_amount=900.0),
        usual("kiosk", "crates", items=[{"quantity": 500}]),
        usual("kiosk", "night", total_amount=4.0, timestamp="2025-03-11 03:00:00"),
        usual(
            "jeweller",
            "night at a new store",
            store_id="new",
            timestamp="2025-03-11 03:00:00",
        ),
        usual("kiosk", "not a number", total_amount=math.nan),
    ]
    inputs.add(
        "purchase_events", *({**each, "appended_at": at(86_400)} for each in next_day)
    )
    scores = sale_anomaly_scores(spark, inputs.dir, work)
    assert collect_sorted_rows(
        scores.filter("score > 3 or is_alert"), "transaction_id", "reason", "is_alert"
    ) == [
        ("crates", "basket", True),
        ("night", "time", True),
        ("night at a new store", "time", False),
        ("not a number", "not_finite", True),
        ("ring at the kiosk", "amount", True),
    ]


def test_scores_do_not_depend_on_where_the_arrivals_are_cut(
    spark, recorded, inputs, work
):
    data_dir = str(recorded / "sf0.001")
    sales = sorted(
        load(data_dir, "purchase_events"), key=lambda row: row["appended_at"]
    )
    for arriving in (sales[:450], sales[450:]):
        inputs.add("purchase_events", *arriving)
        in_two_runs = sale_anomaly_scores(spark, inputs.dir, work)
    found, wanted = (
        {
            row[:2]: row[2]
            for row in collect_sorted_rows(scores, "partition_no", "offset_no", "score")
        }
        for scores in (in_two_runs, sale_anomaly_scores(spark, data_dir))
    )
    assert found == pytest.approx(wanted)
