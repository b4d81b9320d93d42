"""Reports that estimate, or whose output is open, against exact counts in plain Python."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support.brute_force import event_time, deduplicate_records
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.inputs import load, sale
from tillstream import names
from tillstream.plans.bad_messages import bad_message_patterns
from tillstream.plans.baskets import frequent_item_sets, heavy_hitter_items
from tillstream.plans.buyers import distinct_buyers_approx
from tillstream.plans.lateness import arrival_delay_quantiles


def _iter_store_sales_with_event_time(data_dir):
    for row in load(data_dir, "purchase_events"):
        if row["store_id"] is not None and (time := event_time(row["timestamp"])):
            yield row, time


def _item_ids(row: dict) -> list[str]:
    return [
        item["item_id"]
        for item in row["items"] or []
        if item and item["item_id"] is not None
    ]


def _make_basket(transaction: object, *item_ids: object) -> dict:
    return sale(
        transaction_id=f"sale_{transaction}",
        items=[{"item_id": str(each)} for each in item_ids],
    )


def test_delay_quantiles_are_delays_of_the_right_rank(spark, data_dir):
    delays = defaultdict(list)
    for row, time in _iter_store_sales_with_event_time(data_dir):
        delays[row["store_id"]].append(
            (row["appended_at"] - time) // timedelta(milliseconds=1)
        )
    found = collect_sorted_rows(arrival_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in found] == sorted(
        (store, len(own)) for store, own in delays.items()
    )
    for store, count, *quantiles in found:
        own = sorted(delays[store])
        for share, delay in zip([0.5, 0.95, 0.99], quantiles):
            assert delay in own
            assert (
                bisect_left(own, delay) / count - 0.002
                <= share
                <= bisect_right(own, delay) / count + 0.002
            )


def _assert_buyers_within_five_percent(spark, data_dir):
    buyers = defaultdict(set)
    for row, time in _iter_store_sales_with_event_time(data_dir):
        store, day = row["store_id"], time.date()
        for group in [
            ("store_day", store, day),
            ("store", store, None),
            ("day", None, day),
            ("all", None, None),
        ]:
            if row["user_id"] is not None:
                buyers[group].add(row["user_id"])
    found = {
        row[:3]: row[3]
        for row in collect_sorted_rows(distinct_buyers_approx(spark, data_dir))
    }
    assert found == pytest.approx(
        {group: len(users) for group, users in buyers.items()}, rel=0.05, abs=2
    )
    assert all(estimate >= 1 for estimate in found.values())


def test_distinct_buyers_are_within_five_percent(spark, data_dir):
    _assert_buyers_within_five_percent(spark, data_dir)


def test_distinct_buyers_merge_over_stores_when_sketches_are_full(spark, inputs):
    sales = (
        sale(user_id=f"user_{number % 30_001}", store_id=str(number % 2))
        for number in range(50_000)
    )
    inputs.add("purchase_events", *sales)
    _assert_buyers_within_five_percent(spark, inputs.dir)


def _assert_heavy_hitters(spark, data_dir):
    lines = Counter(
        item for row in load(data_dir, "purchase_events") for item in _item_ids(row)
    )
    total = lines.total()
    found = collect_sorted_rows(heavy_hitter_items(spark, data_dir))
    assert {item for item, count in lines.items() if count >= 0.005 * total} <= {
        item for item, *_ in found
    }
    for item, estimate, total_lines in found:
        assert (
            total_lines == total
            and lines[item] >= 0.004 * total
            and abs(estimate - lines[item]) <= 0.001 * total
        )


def test_heavy_hitters_are_complete_and_close(spark, data_dir):
    _assert_heavy_hitters(spark, data_dir)


def test_heavy_hitter_at_the_bar_outlasts_many_more_items_than_counters(
    spark, inputs, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2100"})
    rare = (
        _make_basket(number, *range(number * 17, number * 17 + 17))
        for number in range(2331)
    )
    inputs.add(
        "purchase_events",
        _make_basket("first", *["heavy"] * 200, *["light"] * 159),
        *rare,
    )
    _assert_heavy_hitters(spark, inputs.dir)


def _expected_frequent_itemsets(data_dir, least_baskets=5):
    """Level by level, intersecting each item's set of transactions."""
    holders = defaultdict(set)
    for row in load(data_dir, "purchase_events"):
        for item in _item_ids(row) if row["transaction_id"] else []:
            holders[item].add(row["transaction_id"])
    total = len(set().union(*holders.values()))
    needed = max(least_baskets, math.ceil(total / 1000))
    level = singles = {
        (item,): held for item, held in holders.items() if len(held) >= needed
    }
    while level:
        level = {
            items + more: both
            for items, held in level.items()
            for more, also in singles.items()
            if more[0] > items[-1] and len(both := held & also) >= needed
        }
        yield from (
            (items, len(items), len(held), len(held) / total)
            for items, held in level.items()
        )


def test_item_sets_are_exact(spark, data_dir):
    assert_same_rows(
        frequent_item_sets(spark, data_dir), _expected_frequent_itemsets(data_dir)
    )


def test_item_sets_are_exact_over_several_shards(spark, recorded, monkeypatch):
    monkeypatch.setattr("tillstream.operators.item_sets.BROADCAST_SETS", 100)
    data_dir = str(recorded / "sf0.01")
    found = frequent_item_sets(spark, data_dir, least_baskets=18, shard_baskets=3000)
    assert_same_rows(found, _expected_frequent_itemsets(data_dir, least_baskets=18))


def test_basket_of_thousands_of_frequent_items_counts_in_full(spark, inputs):
    pairs = (
        _make_basket(f"{item}_{copy}", item, item + 1)
        for item in range(0, 2000, 2)
        for copy in range(4)
    )
    inputs.add("purchase_events", *pairs, _make_basket("long", *range(2000)))
    found = collect_sorted_rows(
        frequent_item_sets(spark, inputs.dir), "item_ids", "basket_count"
    )
    assert found == sorted(
        ((str(item), str(item + 1)), 5) for item in range(0, 2000, 2)
    )


def test_every_bad_message_has_one_pattern(spark, data_dir):
    topics = names.MALFORMED_TEXT_TOPIC, names.REJECTED_TEXT_TOPIC
    bad = [
        row
        for row in deduplicate_records(load(data_dir, "text_messages"))
        if row["topic"] in topics
    ]
    assert sum(
        row.message_count for row in bad_message_patterns(spark, data_dir).collect()
    ) == len(bad)


def test_one_fault_is_one_pattern_whatever_the_ids_and_amounts(spark, inputs):
    # The faulty releases are made up for the test.
    releases = [
        lambda n: json.dumps(sale(n, n * 1.5, user_id=n)),
        lambda n: json.dumps(
            sale(n, items=[{"item_id": "i", "price": 1, "quantity": n}] * n)
        ),
        lambda n: json.dumps(sale(n))[: -n - 3],
        lambda n: repr(sale(n)),
        lambda n: f"store=store_{n};total={n}.50;note={'paid in cash ' * n}",
    ]
    texts = [release(number) for release in releases for number in range(1, 8)]
    inputs.add(
        "text_messages",
        *(
            {"topic": names.MALFORMED_TEXT_TOPIC, "msg_value": text.encode()}
            for text in texts
        ),
    )
    assert collect_sorted_rows(
        bad_message_patterns(spark, inputs.dir), "kind", "pattern", "message_count"
    ) == [
        ("broken_json", "cut off or garbled", 7),
        ("broken_json", "single quotes", 7),
        ("object", "items[].name: missing", 7),
        ("object", "user_id: type", 7),
        ("text", "store=*;total=*;note=*", 7),
    ]
