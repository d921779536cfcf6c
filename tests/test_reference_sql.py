"""Each job equals its reference SQL, run in DuckDB over the same tables.

Runs on the small clean table set and on the dirty one (nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tracksmith.plans import audits, catalog_jobs, dashboard, deliveries, estimates, history, labelling, landing, lookups, models, reports, streams

CASES = [
    ("classify_names", labelling.classify_names, labelling.CLASSIFY_NAMES_SQL),
    ("normalize_labels", labelling.normalize_labels, labelling.NORMALIZE_LABELS_SQL),
    ("label_imputation_sensitivity", labelling.label_imputation_sensitivity,
     labelling.LABEL_IMPUTATION_SENSITIVITY_SQL),
    ("gender_count", reports.gender_count, reports.GENDER_COUNT_SQL),
    ("gender_yearly_count", reports.gender_yearly_count, reports.GENDER_YEARLY_COUNT_SQL),
    ("yearly_track_count", reports.yearly_track_count, reports.YEARLY_TRACK_COUNT_SQL),
    ("cumulative_tracks_by_year", reports.cumulative_tracks_by_year, reports.CUMULATIVE_TRACKS_BY_YEAR_SQL),
    ("yearly_change", reports.yearly_change, reports.YEARLY_CHANGE_SQL),
    ("top_artists_by_year", reports.top_artists_by_year, reports.TOP_ARTISTS_BY_YEAR_SQL),
    ("artist_active_span", reports.artist_active_span, reports.ARTIST_ACTIVE_SPAN_SQL),
    ("distinct_artists_by_year", reports.distinct_artists_by_year, reports.DISTINCT_ARTISTS_BY_YEAR_SQL),
    ("decade_gender_rollup", reports.decade_gender_rollup, reports.DECADE_GENDER_ROLLUP_SQL),
    ("gender_share_by_year", reports.gender_share_by_year, reports.GENDER_SHARE_BY_YEAR_SQL),
    ("gender_year_pivot", reports.gender_year_pivot, reports.GENDER_YEAR_PIVOT_SQL),
    ("imputed_share_by_year", reports.imputed_share_by_year, reports.IMPUTED_SHARE_BY_YEAR_SQL),
    ("join_loss_by_year", reports.join_loss_by_year, reports.JOIN_LOSS_BY_YEAR_SQL),
    ("sample_tracks_by_year", estimates.sample_tracks_by_year, estimates.SAMPLE_TRACKS_BY_YEAR_SQL),
    ("catalog_profile", audits.catalog_profile, audits.CATALOG_PROFILE_SQL),
    ("duplicate_artist_ids", audits.duplicate_artist_ids, audits.DUPLICATE_ARTIST_IDS_SQL),
    ("canonical_artists", audits.canonical_artists, audits.CANONICAL_ARTISTS_SQL),
    ("mbid_conflicts", audits.mbid_conflicts, audits.MBID_CONFLICTS_SQL),
    ("conflicting_track_years", audits.conflicting_track_years, audits.CONFLICTING_TRACK_YEARS_SQL),
    ("invalid_song_years", audits.invalid_song_years, audits.INVALID_SONG_YEARS_SQL),
    ("orphan_year_tracks", audits.orphan_year_tracks, audits.ORPHAN_YEAR_TRACKS_SQL),
    ("track_title_mismatch", audits.track_title_mismatch, audits.TRACK_TITLE_MISMATCH_SQL),
    ("song_versions", audits.song_versions, audits.SONG_VERSIONS_SQL),
    ("shared_artist_names", audits.shared_artist_names, audits.SHARED_ARTIST_NAMES_SQL),
    ("artist_track_counts", audits.artist_track_counts, audits.ARTIST_TRACK_COUNTS_SQL),
    ("name_variants", audits.name_variants, audits.NAME_VARIANTS_SQL),
    ("similar_artist_names", audits.similar_artist_names, audits.SIMILAR_ARTIST_NAMES_SQL),
    ("duplicate_songs_by_title", audits.duplicate_songs_by_title, audits.DUPLICATE_SONGS_BY_TITLE_SQL),
    ("guest_credits", audits.guest_credits, audits.GUEST_CREDITS_SQL),
    ("normalized_name_join_counts", audits.normalized_name_join_counts, audits.NORMALIZED_NAME_JOIN_COUNTS_SQL),
    ("unmatched_track_names", audits.unmatched_track_names, audits.UNMATCHED_TRACK_NAMES_SQL),
    ("lexicon_conflicts", audits.lexicon_conflicts, audits.LEXICON_CONFLICTS_SQL),
    ("unknown_first_tokens", audits.unknown_first_tokens, audits.UNKNOWN_FIRST_TOKENS_SQL),
    ("label_coverage", audits.label_coverage, audits.LABEL_COVERAGE_SQL),
    ("search_first_hits", lookups.search_first_hits, lookups.SEARCH_FIRST_HITS_SQL),
    ("entity_first_claims", lookups.entity_first_claims, lookups.ENTITY_FIRST_CLAIMS_SQL),
    ("entity_redirects", lookups.entity_redirects, lookups.ENTITY_REDIRECTS_SQL),
    ("lookup_health_daily", lookups.lookup_health_daily, lookups.LOOKUP_HEALTH_DAILY_SQL),
    ("lookup_artist_entities", lookups.lookup_artist_entities, lookups.LOOKUP_ARTIST_ENTITIES_SQL),
    ("label_artists_combined", lookups.label_artists_combined, lookups.LABEL_ARTISTS_COMBINED_SQL),
    ("lookup_work_list", lookups.lookup_work_list, lookups.LOOKUP_WORK_LIST_SQL),
    ("lookup_retry_plan", lookups.lookup_retry_plan, lookups.LOOKUP_RETRY_PLAN_SQL),
    ("search_request_urls", lookups.search_request_urls, lookups.SEARCH_REQUEST_URLS_SQL),
    ("ingest_catalog", catalog_jobs.ingest_catalog, catalog_jobs.INGEST_CATALOG_SQL),
    ("enrich_artists", catalog_jobs.enrich_artists, catalog_jobs.ENRICH_ARTISTS_SQL),
    ("build_reports", catalog_jobs.build_reports, catalog_jobs.BUILD_REPORTS_SQL),
    ("refresh_song_reports", catalog_jobs.refresh_song_reports, catalog_jobs.REFRESH_SONG_REPORTS_SQL),
    ("validate_delivery_lines", deliveries.validate_delivery_lines, deliveries.VALIDATE_DELIVERY_LINES_SQL),
    ("merge_artist_delivery", deliveries.merge_artist_delivery, deliveries.MERGE_ARTIST_DELIVERY_SQL),
    ("merge_track_delivery", deliveries.merge_track_delivery, deliveries.MERGE_TRACK_DELIVERY_SQL),
    ("merge_year_delivery", deliveries.merge_year_delivery, deliveries.MERGE_YEAR_DELIVERY_SQL),
    ("delivery_change_summary", deliveries.delivery_change_summary, deliveries.DELIVERY_CHANGE_SUMMARY_SQL),
    ("label_drift_by_delivery", deliveries.label_drift_by_delivery, deliveries.LABEL_DRIFT_BY_DELIVERY_SQL),
    ("late_delivery_lines", deliveries.late_delivery_lines, deliveries.LATE_DELIVERY_LINES_SQL),
    ("plan_downloads", landing.plan_downloads, landing.PLAN_DOWNLOADS_SQL),
    ("landing_audit", landing.landing_audit, landing.LANDING_AUDIT_SQL),
    ("stream_ingest_deliveries", streams.stream_ingest_deliveries, streams.STREAM_INGEST_DELIVERIES_SQL),
    ("stream_yearly_track_count", streams.stream_yearly_track_count, streams.STREAM_YEARLY_TRACK_COUNT_SQL),
    ("stream_gender_yearly_count", streams.stream_gender_yearly_count, streams.STREAM_GENDER_YEARLY_COUNT_SQL),
    ("stream_delivery_dedupe", streams.stream_delivery_dedupe, streams.STREAM_DELIVERY_DEDUPE_SQL),
    ("stream_hourly_arrivals", streams.stream_hourly_arrivals, streams.STREAM_HOURLY_ARRIVALS_SQL),
    ("stream_latest_lookup_status", streams.stream_latest_lookup_status, streams.STREAM_LATEST_LOOKUP_STATUS_SQL),
    ("stream_lookup_retries", streams.stream_lookup_retries, streams.STREAM_LOOKUP_RETRIES_SQL),
    ("artist_identity_clusters", models.artist_identity_clusters, models.ARTIST_IDENTITY_CLUSTERS_SQL),
    ("label_agreement", lookups.label_agreement, lookups.LABEL_AGREEMENT_SQL),
    ("catalog_history", history.catalog_history, history.CATALOG_HISTORY_SQL),
    ("country_report", dashboard.country_report, dashboard.COUNTRY_REPORT_SQL),
    ("build_song_facts", dashboard.build_song_facts, dashboard.BUILD_SONG_FACTS_SQL),
    ("title_word_trends", dashboard.title_word_trends, dashboard.TITLE_WORD_TRENDS_SQL),
    ("update_catalog_reports", dashboard.update_catalog_reports, dashboard.UPDATE_CATALOG_REPORTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables, name, job, sql):
    root = data_dir(tables)
    assert_same_rows(job(spark, root), duck(root), sql)
