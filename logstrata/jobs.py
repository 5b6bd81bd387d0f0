"""Registry of jobs that can be run by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from logstrata.models import anomalies, bots, forecast, next_page, routes, segments
from logstrata.plans import (
    amplifier,
    compaction,
    erasure,
    history,
    late,
    layers,
    quality,
    retention,
    warehouse,
)
from logstrata.reports import (
    abuse,
    audience,
    caching,
    delivery,
    direct,
    drift,
    estimates,
    fields,
    links,
    orders,
    profiles,
    rankings,
    referers,
    repeats,
    rings,
    traffic,
    trends,
    visits,
)
from logstrata.streaming.errors import ErrorAlerts, ErrorRetries
from logstrata.streaming.hourly import LiveHourlyReport, LivePerDeviceReport
from logstrata.streaming.ingest import CuratedLines, DistinctRequests
from logstrata.streaming.job import StreamJob
from logstrata.streaming.lateness import LateLines
from logstrata.streaming.sessions import LiveSessions

# Each job takes a SparkSession and the input table directory. Jobs that write their own outputs
# also take ``out_dir``.
TABLE_JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        fields.extract_fields,
        fields.parse_full_format,
        fields.repair_timestamps,
        fields.clean_line_fields,
        repeats.dedup_with_request,
        repeats.dedup_loss_audit,
        profiles.raw_null_profile,
        profiles.curated_null_profile,
        profiles.infer_layer_types,
        layers.agg_per_device,
        layers.agg_across_device,
        amplifier.amplify_log,
        quality.quarantine_bad_lines,
        quality.validate_cleansed_rows,
        quality.reconcile_layers,
        late.merge_late_requests,
        late.backfill_day_partitions,
        late.refresh_hourly_report,
        retention.anonymize_old_requests,
        erasure.erase_client_requests,
        compaction.compact_curated_files,
        warehouse.load_request_warehouse,
        history.client_agent_history,
        direct.direct_hourly_report,
        direct.utc_hourly_report,
        drift.daily_field_drift,
        delivery.delivery_lag,
        delivery.server_silences,
        traffic.hourly_distinct_clients,
        traffic.traffic_rollup,
        traffic.hourly_status_classes,
        traffic.section_size_percentiles,
        caching.replay_cache_lifetimes,
        trends.hourly_trend,
        trends.traffic_spikes,
        trends.daily_peak_load,
        rankings.top_pages_per_day,
        rankings.top_clients_by_volume,
        audience.traffic_by_network,
        audience.agent_family_share,
        audience.clients_behind_proxies,
        audience.daily_active_clients,
        audience.weekly_retention,
        audience.client_sample,
        visits.client_sessions,
        visits.landing_page_bounces,
        visits.page_transitions,
        orders.order_funnel,
        orders.order_attribution,
        referers.referer_hosts,
        referers.broken_links,
        referers.search_terms,
        abuse.rate_limit_breaches,
        abuse.login_guessing,
        abuse.path_scanners,
        abuse.periodic_pollers,
        rings.scanner_rings,
        rings.similar_clients,
        links.page_rank,
        links.click_depth,
        links.frequent_product_sets,
        estimates.approx_hourly_clients,
        estimates.approx_reach_rollup,
        estimates.approx_size_quantiles,
        estimates.approx_heavy_hitters,
        bots.bot_classifier,
        segments.client_segments,
        forecast.hourly_forecast,
        next_page.next_page_model,
        anomalies.unusual_client_hours,
        routes.learn_url_templates,
    )
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "lines_to_curated": CuratedLines,
    "dedup_requests": DistinctRequests,
    "hourly_report": LiveHourlyReport,
    "per_device_upsert": LivePerDeviceReport,
    "client_sessions": LiveSessions,
    "error_alerts": ErrorAlerts,
    "late_lines": LateLines,
    "error_retries": ErrorRetries,
}
