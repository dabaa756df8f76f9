"""The catalogue's jobs by name, each a function of (spark, source_dir, **params).

``JOBS`` return a table. ``WRITERS`` write theirs, to places named by their parameters.
"""

from __future__ import annotations

from cinelake.plans import (audit, bronze, catalog_feed, corrections, dependencies, forecast, genres, history, jumps, lists, marts,
                            periods, profiling, quality, raw_upkeep, refresh, renumbering, repair, silver, silver_audit,
                            similar, sketches, staging)
from cinelake.sinks import clustering, warehouse, warehouse_fit
from cinelake.streaming import jobs as streams
from cinelake.streaming import overdue

JOBS = {
    # raw layer and page checks
    "land_raw_snapshot": bronze.land_raw_snapshot,
    "bronze_items": bronze.bronze_items,
    "ingestion_stats": bronze.ingestion_stats,
    "page_contract_check": bronze.page_contract_check,
    "corrupt_page_quarantine": bronze.corrupt_page_quarantine,
    "page_versions_report": bronze.page_versions_report,
    "late_landings": bronze.late_landings,
    "missing_pages": bronze.missing_pages,
    "missing_list_snapshots": bronze.missing_list_snapshots,
    "feed_freshness": bronze.feed_freshness,
    "raw_retention": bronze.raw_retention,
    "maintain_raw_layer": raw_upkeep.maintain_raw_layer,
    "raw_expired_partitions": bronze.raw_expired_partitions,
    "plan_page_requests": bronze.plan_page_requests,
    "short_pages": bronze.short_pages,
    # silver, staging, marts
    "clean_movies": silver.clean_movies,
    "clean_series": silver.clean_series,
    "backfill_silver_movies": silver.backfill_silver_movies,
    "backfill_silver_series": silver.backfill_silver_series,
    "backfill_skipped_dates": silver.backfill_skipped_dates,
    "stg_movies": staging.stg_movies,
    "stg_series": staging.stg_series,
    "fct_top_content": marts.fct_top_content,
    "dim_languages": marts.dim_languages,
    "language_share_daily": marts.language_share_daily,
    "top_content_daily": marts.top_content_daily,
    "daily_refresh": refresh.daily_refresh,
    # history and lists
    "current_catalog_upsert": history.current_catalog_upsert,
    "catalog_change_feed": catalog_feed.catalog_change_feed,
    "title_history_scd2": history.title_history_scd2,
    "catalog_growth_daily": history.catalog_growth_daily,
    "snapshot_diff": history.snapshot_diff,
    "popularity_trend": history.popularity_trend,
    "vote_growth": history.vote_growth,
    "vote_count_drops": history.vote_count_drops,
    "language_changes": history.language_changes,
    "popularity_jumps": jumps.popularity_jumps,
    "popularity_forecast": forecast.popularity_forecast,
    "similar_titles": similar.similar_titles,
    "renumbered_titles": renumbering.renumbered_titles,
    "daily_list_positions": lists.daily_list_positions,
    "rank_movement": lists.rank_movement,
    "days_on_list": lists.days_on_list,
    "list_entries_exits": lists.list_entries_exits,
    "list_overlap_daily": lists.list_overlap_daily,
    "list_runs": lists.list_runs,
    "distinct_titles_by_period": periods.distinct_titles_by_period,
    # profiling, audits, tests
    "item_field_errors": profiling.item_field_errors,
    "item_key_profile": profiling.item_key_profile,
    "date_parse_failures": profiling.date_parse_failures,
    "pagination_drift": profiling.pagination_drift,
    "long_text_report": profiling.long_text_report,
    "cross_list_value_conflicts": profiling.cross_list_value_conflicts,
    "item_quarantine": audit.item_quarantine,
    "silver_bronze_reconcile": audit.silver_bronze_reconcile,
    "silver_quality_tests": quality.silver_quality_tests,
    "row_count_audit": quality.row_count_audit,
    "not_null_failing_rows": quality.not_null_failing_rows,
    "unique_failing_rows": quality.unique_failing_rows,
    "language_code_audit": quality.language_code_audit,
    "genre_share_daily": genres.genre_share_daily,
    "silver_provenance": corrections.silver_provenance,
    "late_load_corrections": corrections.late_load_corrections,
    "repair_silver_tables": repair.repair_silver_tables,
    "publish_models": refresh.publish_models,
    "silver_raw_audit": silver_audit.silver_raw_audit,
    "warehouse_load_prepared": warehouse.warehouse_load_prepared,
    "warehouse_fit_check": warehouse_fit.warehouse_fit_check,
    "silver_column_dependencies": dependencies.silver_column_dependencies,
    "silver_layout_report": clustering.silver_layout_report,
    # sketches
    "approx_distinct_titles_daily": sketches.approx_distinct_titles_daily,
    "approx_popularity_quantiles": sketches.approx_popularity_quantiles,
    "approx_frequent_titles": sketches.approx_frequent_titles,
    # streams
    "stream_land_pages": streams.stream_land_pages,
    "stream_clean_catalog": streams.stream_clean_catalog,
    "stream_ingestion_counts": streams.stream_ingestion_counts,
    "stream_page_contract_alerts": streams.stream_page_contract_alerts,
    "overdue_list_alerts": overdue.overdue_list_alerts,
}

WRITERS = {
    "fetch_and_refresh": refresh.fetch_and_refresh,
    "load_silver": silver.load_silver,
    "cluster_silver": clustering.cluster_silver,
    "publish_staging": staging.publish_staging,
    "publish_marts": marts.publish_marts,
    "merge_title_history": history.merge_title_history,
    "publish_genre_share": genres.publish_genre_share,
    "correct_silver": corrections.correct_silver,
    "replace_silver_tables": repair.replace_silver_tables,
    "retain_raw_layer": bronze.retain_raw_layer,
}
