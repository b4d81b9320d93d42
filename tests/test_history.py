"""Test the decoded sale history ingested from the sale topic."""

from tests.support.compare import collect_sorted_rows
from tests.support.inputs import at, framed, request, sale
from tillstream import Workspace
from tillstream.plans.backfill import store_revenue_backfill
from tillstream.streaming.history import sale_history_feed
from tillstream.streaming.intake import sale_publish


def test_recorded_sale_takes_precedence_over_frame_at_same_offset_from_another_day(
    spark, inputs, work
):
    inputs.register_sale_schemas()
    inputs.add("purchase_events", sale(amount=1.0))
    inputs.add(
        "sale_frames",
        *(
            {**framed(sale(amount=amount)), "appended_at": at(86_400)}
            for amount in (2.0, 4.0)
        ),
    )
    for _ in range(2):
        assert collect_sorted_rows(
            sale_history_feed(spark, inputs.dir, work), "fed_count", "revenue"
        ) == [(0, 1.0), (1, 4.0)]


def test_backfill_includes_sales_published_by_intake(spark, inputs, work):
    inputs.register_sale_schemas()
    inputs.add("sale_requests", request(sale(1, 2.0)), request(sale(2, 4.0)))
    intake_workspace = Workspace.fresh(spark, "intake")
    sale_publish(spark, inputs.dir, intake_workspace)
    sale_history_feed(spark, inputs.dir, work, publisher=intake_workspace.path)
    assert collect_sorted_rows(store_revenue_backfill(spark, work.path)) == [
        ("A", at(60), 6.0)
    ]
