"""End-to-end sales pipeline, from request intake to the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tillstream import names
from tillstream.streaming.dashboard import deliver_alerts
from tillstream.streaming.documents import write_documents, get_folder_collection
from tillstream.streaming.intake import publish_sales, read_request_stream
from tillstream.streaming.revenue import publish_revenue
from tillstream.workspace import Workspace


def sales_end_to_end(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Run the intake, publishing, document, per-minute revenue and dashboard stages, and return the alerts.

    No stage starts unless the sale schema is registered. Each stage has its own checkpoint, so a rerun
    in the same workspace preserves existing output and processes only new requests.
    """
    work = Workspace.of_job(spark, "sales_end_to_end", work)
    registry = work.registry(data_dir)
    schema_version = registry.latest()
    sale_topic = work.topic(names.SALE_TOPIC)
    revenue_topic = work.topic(names.REVENUE_TOPIC)

    publish_sales(read_request_stream(spark, data_dir), schema_version, work)
    write_documents(sale_topic.stream(), registry, get_folder_collection(work), work)
    publish_revenue(sale_topic.stream(), registry, work)
    dashboard = deliver_alerts(revenue_topic.stream(), work)
    return dashboard.alerts.read().select("store_id", "window_end", "total_revenue")
