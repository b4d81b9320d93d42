"""Registry of jobs that can be run by name. Each takes a SparkSession and the input data directory."""

from tillstream.models import anomalies, forecast, recommendations, segments
from tillstream.plans import (
    backfill,
    bad_messages,
    baskets,
    buyers,
    compatibility,
    deployment,
    evolution,
    lateness,
    log_health,
    readers,
    recovery,
    release_gate,
    requests,
    revenue_reports,
    warehouse_loads,
)
from tillstream.streaming import (
    archive,
    cleaning,
    connector,
    corrections,
    dashboard,
    delivery,
    documents,
    end_to_end,
    history,
    idle,
    intake,
    redrive,
    relay,
    restart,
    revenue,
    sessions,
    slowest_partition,
    store_metrics,
    upserts,
    warehouse,
)

JOBS = {
    job.__name__: job
    for job in (
        archive.object_store_archive,
        cleaning.contract_enforce,
        cleaning.event_time_quarantine,
        cleaning.sale_dedup_stream,
        connector.warehouse_connector_run,
        corrections.store_revenue_corrections,
        dashboard.revenue_alerts,
        dashboard.revenue_alerts_resume,
        delivery.request_delivery_match,
        documents.document_sink,
        documents.frame_dead_letters,
        end_to_end.sales_end_to_end,
        history.sale_history_feed,
        idle.store_revenue_idle_close,
        intake.sale_intake,
        intake.sale_publish,
        intake.request_conform,
        redrive.frame_json_redrive,
        relay.uppercase_relay,
        restart.store_revenue_next_run,
        revenue.store_revenue_stream,
        sessions.user_purchase_sessions,
        slowest_partition.store_revenue_slowest_partition,
        store_metrics.store_revenue_deduplicated,
        store_metrics.store_hourly_averages,
        store_metrics.store_revenue_sliding,
        upserts.store_revenue_late_upsert,
        upserts.transaction_upsert,
        upserts.revenue_latest_upsert,
        warehouse.warehouse_sink,
        warehouse.warehouse_dead_letters,
        backfill.store_revenue_backfill,
        bad_messages.bad_message_patterns,
        baskets.item_revenue_daily,
        baskets.basket_total_mismatch,
        baskets.heavy_hitter_items,
        baskets.frequent_item_sets,
        buyers.user_spend_profile,
        buyers.distinct_buyers_approx,
        compatibility.schema_compatibility_audit,
        deployment.schema_deploy,
        evolution.frame_schema_census,
        evolution.frame_decode_evolved,
        lateness.late_sales_audit,
        lateness.watermark_delay_tradeoff,
        lateness.store_silence_periods,
        lateness.arrival_delay_quantiles,
        log_health.offset_gap_audit,
        log_health.topic_throughput,
        readers.consumer_lag,
        readers.consumer_lag_history,
        recovery.event_time_recovery,
        recovery.undelivered_sales_replay,
        release_gate.schema_release_gate,
        requests.request_validation_errors,
        requests.intake_outcome_summary,
        requests.narrowing_loss_audit,
        requests.request_field_drift,
        revenue_reports.store_revenue_rollup,
        revenue_reports.store_running_revenue,
        revenue_reports.top_stores_hourly,
        revenue_reports.revenue_spike_alerts,
        revenue_reports.revenue_overcount_audit,
        warehouse_loads.warehouse_fail_fast,
        warehouse_loads.warehouse_flush_batches,
        warehouse_loads.warehouse_content_extract,
        anomalies.sale_anomaly_scores,
        forecast.store_revenue_forecast,
        recommendations.item_recommendations,
        segments.user_segments,
    )
}
