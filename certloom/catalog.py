"""Registry of job entry points, grouped by domain. Each job takes a SparkSession and the input directory."""

from certloom.plans.feed.accounting import (
    delivery_batch_accounting,
    delivery_run_totals,
    undelivered_record_replay,
)
from certloom.plans.feed.delivery import (
    collector_delivery,
    outbox_delivery,
    queued_record_delivery,
)
from certloom.plans.feed.events import (
    batched_event_feed,
    processing_log_events,
    record_event_feed,
    summary_metric_events,
)
from certloom.plans.feed.staleness import collector_stale_statuses
from certloom.plans.feed.workbook_run import workbook_delivery_run
from certloom.plans.history.changes import (
    matrix_version_changes,
    snapshot_changes,
    unchanged_snapshots,
)
from certloom.plans.history.current import current_status_upsert
from certloom.plans.history.slippage import roadmap_slippage
from certloom.plans.history.validity import status_history
from certloom.plans.ingest.combined import combined_record_sources
from certloom.plans.ingest.datasets import csv_to_dataset_documents
from certloom.plans.ingest.export import csv_snapshot_export
from certloom.plans.ingest.grids import grid_run_reports, grid_to_standard_records
from certloom.plans.ingest.retention import snapshot_retention, stale_outputs
from certloom.plans.ingest.stored_files import (
    csv_snapshot_load,
    dataset_document_load,
    latest_snapshot_load,
)
from certloom.plans.matrix.backfill import matrix_backfill_resume
from certloom.plans.matrix.convert import (
    export_to_records,
    matrix_to_records,
    workbook_to_records,
)
from certloom.plans.matrix.inspection import (
    cell_classification,
    expansion_audit,
    merged_cell_fill,
    sheet_headings,
)
from certloom.plans.matrix.reverse import (
    matrix_round_trip_losses,
    records_to_matrix,
    records_to_workbooks,
)
from certloom.plans.matrix.scheduled import scheduled_matrix_run
from certloom.plans.matrix.sync import sync_tracked_workbooks
from certloom.plans.matrix.unknown import unknown_certification_report
from certloom.plans.models.clusters import product_profile_clusters
from certloom.plans.models.forecast import status_mix_forecast
from certloom.plans.models.name_groups import product_name_groups
from certloom.plans.models.run_duration import run_duration_model
from certloom.plans.models.slip import roadmap_slip_model
from certloom.plans.models.status import missing_status_model
from certloom.plans.monitoring.alerts import (
    error_burst_alert,
    high_error_rate_alert,
    processing_failure_alert,
    slow_run_alert,
)
from certloom.plans.monitoring.dashboard import (
    approx_duration_percentiles,
    duration_series,
    error_rate_series,
    execution_counts,
    success_rate_bands,
)
from certloom.plans.monitoring.logs import (
    error_type_frequency,
    events_sent_gauge,
    record_volume_drops,
    records_processed_gauge,
    run_trace,
)
from certloom.plans.monitoring.recovery import missed_daily_runs, retry_chains
from certloom.plans.monitoring.usage import api_call_usage
from certloom.plans.quality.cells import fill_leak_audit, misread_cells
from certloom.plans.quality.defaults import default_status_notes, region_rule_fallback
from certloom.plans.quality.headings import (
    heading_drift,
    heading_match_suggestions,
    mapping_upsert,
)
from certloom.plans.quality.records import (
    conflicting_records,
    mapping_mismatches,
    record_validation,
)
from certloom.plans.reports.coverage import (
    daily_compliance_trend,
    product_scorecard,
    regional_coverage_rollup,
)
from certloom.plans.reports.gaps import infrastructure_gaps, market_readiness
from certloom.plans.reports.profiles import (
    approx_distinct_profile,
    dataset_summary,
    value_distributions,
)
from certloom.plans.reports.roadmap import roadmap_coverage_outlook, roadmap_items
from certloom.plans.trials.dry_run import feed_dry_run
from certloom.plans.trials.seed import install_sample_inventory, seed_inventories
from certloom.sources.standard_mapping import install_standard_mapping
from certloom.streaming.alerts import stream_alert_incidents, stream_failure_causes
from certloom.streaming.dashboard import (
    stream_duration_p95,
    stream_execution_counts,
    stream_log_gauges,
    stream_success_rate,
)
from certloom.streaming.delivery import stream_delivery_progress
from certloom.streaming.ingest import stream_grid_ingest, stream_matrix_refresh

JOBS = (
    # Wide-format sheets
    matrix_to_records,
    workbook_to_records,
    export_to_records,
    matrix_backfill_resume,
    sheet_headings,
    merged_cell_fill,
    cell_classification,
    expansion_audit,
    records_to_matrix,
    records_to_workbooks,
    matrix_round_trip_losses,
    scheduled_matrix_run,
    unknown_certification_report,
    sync_tracked_workbooks,
    # Long-format record files
    grid_to_standard_records,
    grid_run_reports,
    combined_record_sources,
    csv_to_dataset_documents,
    csv_snapshot_export,
    snapshot_retention,
    stale_outputs,
    csv_snapshot_load,
    dataset_document_load,
    latest_snapshot_load,
    # Event feed
    record_event_feed,
    batched_event_feed,
    summary_metric_events,
    processing_log_events,
    delivery_batch_accounting,
    delivery_run_totals,
    undelivered_record_replay,
    collector_delivery,
    workbook_delivery_run,
    collector_stale_statuses,
    outbox_delivery,
    queued_record_delivery,
    # Data quality
    record_validation,
    mapping_mismatches,
    conflicting_records,
    fill_leak_audit,
    misread_cells,
    region_rule_fallback,
    default_status_notes,
    heading_drift,
    heading_match_suggestions,
    mapping_upsert,
    # Reports
    dataset_summary,
    value_distributions,
    approx_distinct_profile,
    product_scorecard,
    regional_coverage_rollup,
    daily_compliance_trend,
    market_readiness,
    infrastructure_gaps,
    roadmap_items,
    roadmap_coverage_outlook,
    # History
    snapshot_changes,
    matrix_version_changes,
    unchanged_snapshots,
    current_status_upsert,
    roadmap_slippage,
    status_history,
    # Monitoring
    execution_counts,
    success_rate_bands,
    error_rate_series,
    duration_series,
    approx_duration_percentiles,
    high_error_rate_alert,
    error_burst_alert,
    processing_failure_alert,
    slow_run_alert,
    records_processed_gauge,
    events_sent_gauge,
    error_type_frequency,
    record_volume_drops,
    run_trace,
    missed_daily_runs,
    retry_chains,
    api_call_usage,
    # Models
    product_profile_clusters,
    status_mix_forecast,
    product_name_groups,
    run_duration_model,
    roadmap_slip_model,
    missing_status_model,
    # Dry runs and seed data
    feed_dry_run,
    seed_inventories,
    install_standard_mapping,
    install_sample_inventory,
    # Streaming jobs
    stream_execution_counts,
    stream_success_rate,
    stream_duration_p95,
    stream_log_gauges,
    stream_alert_incidents,
    stream_failure_causes,
    stream_delivery_progress,
    stream_matrix_refresh,
    stream_grid_ingest,
)
