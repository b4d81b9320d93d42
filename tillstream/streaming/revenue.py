"""Main job: aggregate the framed sale topic into revenue per store and minute, and publish it to the revenue topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream import names
from tillstream.functions.times import parse_strict_timestamp
from tillstream.operators.frames import (
    DEAD_LETTER_FRAME_SCHEMA,
    decode_frames,
    load_sale_subject,
    get_invalid_frames,
)
from tillstream.operators.revenue_messages import from_messages, to_messages
from tillstream.operators.windows import (
    WATERMARK_DELAY_SECONDS,
    tumbling_revenue,
    with_watermark,
)
from tillstream.sinks.files import AppendLog
from tillstream.sources.registry import SchemaRegistry
from tillstream.sources.topics import Topic
from tillstream.workspace import Workspace, cached

# The three sale fields needed to compute revenue.
READER_SCHEMA = "store_id string, total_amount float, timestamp string"


def store_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    work: Workspace | None = None,
    length: str = "1 minute",
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Publish each store's revenue as JSON once per closed window, and return the published rows."""
    work = Workspace.of_job(spark, "store_revenue_stream", work)
    frames = work.subscribe(data_dir, "sale_frames", names.SALE_TOPIC, spread=True)
    return from_messages(
        publish_revenue(
            frames, work.registry(data_dir), work, length, delay_seconds
        ).read()
    )


def publish_revenue(
    frames: DataFrame,
    registry: SchemaRegistry,
    work: Workspace,
    length: str = "1 minute",
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> Topic:
    """Publish one revenue message per store and closed window from a stream of frames, and return the topic.

    Two queries are needed because a stateful query has only one sink. The first decodes each frame once and
    quarantines invalid records; the second runs the windowed aggregation on the three remaining narrow columns.
    """
    topic = work.topic(names.REVENUE_TOPIC)
    amounts = _decode_amounts(frames, registry, work).stream(whole_backlog=True)
    revenue = tumbling_revenue(with_watermark(amounts, delay_seconds), length)
    work.for_each_batch("revenue_windows", to_messages(revenue), topic.append)
    return topic


def _decode_amounts(
    frames: DataFrame, registry: SchemaRegistry, work: Workspace
) -> AppendLog:
    amounts = work.log(
        "sale_amounts", "store_id string, total_amount float, event_time timestamp"
    )
    quarantine = work.log("uncounted_frames", DEAD_LETTER_FRAME_SCHEMA)
    has_event_time = F.col("event_time").isNotNull()

    def decode_and_route(batch: DataFrame, batch_id: int) -> None:
        subject = load_sale_subject(batch, registry)
        decoded = (
            decode_frames(batch, subject, StructType.fromDDL(READER_SCHEMA))
            .withColumn("event_time", parse_strict_timestamp(F.col("sale.timestamp")))
            .withColumn("msg_value", F.when(~has_event_time, F.col("msg_value")))
        )
        with cached(decoded):
            amounts.append(
                decoded.filter(has_event_time).select("sale.*", "event_time"), batch_id
            )
            invalid_time_sales = decoded.filter(
                F.col("sale").isNotNull() & ~has_event_time
            ).withColumn("reason", F.lit("bad_event_time"))
            quarantine.append(
                get_invalid_frames(decoded, subject).unionByName(
                    invalid_time_sales, allowMissingColumns=True
                ),
                batch_id,
            )

    work.for_each_batch("revenue_decoding", frames, decode_and_route)
    return amounts
