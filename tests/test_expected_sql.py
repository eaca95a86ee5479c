"""Every job with expected-result SQL returns exactly what the SQL returns, on the smallest
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from pawprint.plans import gif_loads, gifs, listings, reports, run, staging
from pawprint.streaming import ingest
from pawprint.streaming import report as sreport
from tests.conftest import duck, normalize

CASES = [
    (reports.daily_report, reports.DAILY_REPORT_SQL),
    (reports.daily_report_full_span, reports.DAILY_REPORT_FULL_SPAN_SQL),
    (reports.daily_report_records, reports.DAILY_REPORT_RECORDS_SQL),
    (reports.distinct_union_events, reports.DISTINCT_UNION_EVENTS_SQL),
    (reports.daily_stats_long, reports.DAILY_STATS_LONG_SQL),
    (reports.order_by_day, reports.ORDER_BY_DAY_SQL),
    (reports.daily_volume, reports.DAILY_VOLUME_SQL),
    (reports.daily_row_count, reports.DAILY_ROW_COUNT_SQL),
    (reports.unpivot_series, reports.UNPIVOT_SERIES_SQL),
    (reports.stack_series, reports.STACK_SERIES_SQL),
    (reports.group_by_measures, reports.GROUP_BY_MEASURES_SQL),
    (reports.zip_daily_series, reports.ZIP_DAILY_SERIES_SQL),
    (reports.report_csv_roundtrip, reports.REPORT_CSV_ROUNDTRIP_SQL),
    (staging.distinct_stage_rows, staging.DISTINCT_STAGE_ROWS_SQL),
    (staging.listing_key_violations, staging.LISTING_KEY_VIOLATIONS_SQL),
    (staging.gif_key_violations, staging.GIF_KEY_VIOLATIONS_SQL),
    (staging.upsert_listings, staging.UPSERT_LISTINGS_SQL),
    (staging.upsert_gifs, staging.UPSERT_GIFS_SQL),
    (staging.upsert_filtered_trending, staging.UPSERT_FILTERED_TRENDING_SQL),
    (staging.replay_listing_stage, staging.REPLAY_LISTING_STAGE_SQL),
    (staging.replay_gif_stage, staging.REPLAY_GIF_STAGE_SQL),
    (staging.listing_changes, staging.LISTING_CHANGES_SQL),
    (staging.load_audit, staging.LOAD_AUDIT_SQL),
    (staging.table_count, staging.TABLE_COUNT_SQL),
    (staging.filter_slug_any, staging.FILTER_SLUG_ANY_SQL),
    (staging.filter_slug_exclude, staging.FILTER_SLUG_EXCLUDE_SQL),
    (gifs.gif_search_items, gifs.GIF_SEARCH_ITEMS_SQL),
    (gifs.filter_gif_search, gifs.FILTER_GIF_SEARCH_SQL),
    (gifs.drop_all_duplicates, gifs.DROP_ALL_DUPLICATES_SQL),
    (gifs.drop_zero_dates, gifs.DROP_ZERO_DATES_SQL),
    (gifs.page_quota, gifs.PAGE_QUOTA_SQL),
    (gifs.gif_staged_items, gifs.GIF_STAGED_ITEMS_SQL),
    (gif_loads.gif_search_ingest, gifs.GIF_SEARCH_INGEST_SQL),
    (gifs.trending_ingest, gifs.TRENDING_INGEST_SQL),
    (gifs.gif_page_rejects, gifs.GIF_PAGE_REJECTS_SQL),
    (gifs.request_manifest, gifs.REQUEST_MANIFEST_SQL),
    (listings.parse_listing_times, listings.PARSE_LISTING_TIMES_SQL),
    (listings.listing_conform, listings.LISTING_CONFORM_SQL),
    (listings.listing_rejects, listings.LISTING_REJECTS_SQL),
    (listings.filter_listing_search, listings.FILTER_LISTING_SEARCH_SQL),
    (listings.page_slice, listings.PAGE_SLICE_SQL),
    (listings.listing_ingest, listings.LISTING_INGEST_SQL),
    (listings.shelter_daily_volume, listings.SHELTER_DAILY_VOLUME_SQL),
    (gifs.gif_item_rejects, gifs.GIF_ITEM_REJECTS_SQL),
    (gifs.gif_topic_daily_volume, gifs.GIF_TOPIC_DAILY_VOLUME_SQL),
    (ingest.incremental_gif_ingest, gifs.GIF_SEARCH_INGEST_SQL),
    (ingest.incremental_listing_ingest, listings.LISTING_INGEST_SQL),
    (sreport.streaming_daily_report, sreport.STREAMING_DAILY_REPORT_SQL),
    (sreport.run_audit, sreport.RUN_AUDIT_SQL),
    (run.scheduled_run, run.SCHEDULED_RUN_SQL),
    (gifs.run_request_backlog, gifs.RUN_REQUEST_BACKLOG_SQL),
    (gif_loads.second_gif_load, gif_loads.SECOND_GIF_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_expected_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    got = normalize(job(spark, source).collect())
    want = normalize(duck(source).execute(sql).fetchall())
    assert got == want
