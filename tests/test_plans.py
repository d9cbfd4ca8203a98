"""Every plan that can be expressed in SQL exactly matches its reference query."""

from itertools import product

import pytest

from footfall.plans import (
    accounting,
    audience,
    bots,
    dashboard,
    incidents,
    ingest,
    live_views,
    models,
    navigation,
    page_graph,
    quality,
    replays,
)
from tests.comparing import assert_matches_sql

SQL_BY_PLAN = {
    ingest.page_clicks_per_minute: ingest.PAGE_CLICKS_PER_MINUTE_SQL,
    ingest.recount_message_log: ingest.MESSAGE_COUNTS_SQL,
    ingest.parse_click_messages: ingest.PARSED_MESSAGES_SQL,
    ingest.valid_click_events: ingest.VALID_EVENTS_SQL,
    ingest.quarantined_events: ingest.QUARANTINED_EVENTS_SQL,
    ingest.quarantine_messages: ingest.REJECTED_MESSAGES_SQL,
    ingest.dedupe_click_events: ingest.DEDUPLICATED_EVENTS_SQL,
    ingest.publish_click_events: ingest.PUBLISHED_MESSAGES_SQL,
    ingest.assign_weighted_pages: ingest.WEIGHTED_PAGES_SQL,
    replays.stream_update_log: replays.UPDATE_LOG_SQL,
    replays.stream_late_drops: replays.LATE_DROPS_SQL,
    replays.stream_future_time_guard: replays.GUARDED_COUNTS_SQL,
    replays.stream_resume_after_stop: replays.RESUMED_COUNTS_SQL,
    replays.stream_replay_from_earliest: replays.REPLAYED_COUNTS_SQL,
    live_views.stream_page_type_counts: live_views.PAGE_TYPE_COUNTS_SQL,
    live_views.stream_sliding_top_pages: live_views.SLIDING_TOP_PAGES_SQL,
    live_views.stream_address_rate_alerts: live_views.ADDRESS_RATE_ALERTS_SQL,
    live_views.stream_critical_page_alerts: live_views.CRITICAL_PAGE_ALERTS_SQL,
    live_views.stream_dedup_page_counts: live_views.UNIQUE_CLICK_COUNTS_SQL,
    live_views.stream_user_sessions: live_views.MESSAGE_SESSIONS_SQL,
    live_views.stream_page_transitions: live_views.PAGE_FLOW_SQL,
    live_views.stream_abandoned_carts: live_views.ABANDONED_CARTS_SQL,
    live_views.stream_hourly_rollup: live_views.HOURLY_TOTALS_SQL,
    accounting.message_offset_gaps: accounting.OFFSET_GAPS_SQL,
    accounting.stream_partition_ledger: accounting.PARTITION_RECONCILIATION_SQL,
    accounting.recover_quarantined_messages: accounting.RECOVERED_COUNTS_SQL,
    dashboard.latest_page_counts: dashboard.LATEST_COUNTS_SQL,
    dashboard.dashboard_clicks_per_page: dashboard.CLICKS_PER_PAGE_SQL,
    dashboard.dashboard_last_minute: dashboard.LAST_MINUTE_SQL,
    dashboard.traffic_rollup: dashboard.ROLLUP_SQL,
    dashboard.top_pages_per_hour: dashboard.TOP_PAGES_SQL,
    dashboard.trending_pages: dashboard.TRENDING_PAGES_SQL,
    dashboard.critical_page_series: dashboard.CRITICAL_SERIES_SQL,
    dashboard.page_type_traffic_share: dashboard.TYPE_SHARES_SQL,
    dashboard.canonical_page_clicks: dashboard.CANONICAL_CLICKS_SQL,
    dashboard.catalogue_coverage: dashboard.CATALOGUE_GAPS_SQL,
    incidents.page_traffic_spikes: incidents.SPIKES_SQL,
    incidents.critical_page_drops: incidents.CRITICAL_DROPS_SQL,
    incidents.traffic_outages: incidents.OUTAGES_SQL,
    quality.ingest_health_per_minute: quality.INGEST_HEALTH_SQL,
    quality.payload_schema_drift: quality.SCHEMA_DRIFT_SQL,
    quality.client_clock_faults: quality.CLOCK_SKEW_SQL,
    quality.event_field_profile: quality.FIELD_PROFILE_SQL,
    quality.lateness_allowance_report: quality.LATE_DROPS_BY_THRESHOLD_SQL,
    quality.count_log_overcount_audit: quality.OVERCOUNT_AUDIT_SQL,
    audience.browser_device_traffic: audience.CLIENT_TRAFFIC_SQL,
    audience.visitor_retention: audience.RETENTION_SQL,
    navigation.user_sessions: navigation.SESSIONS_SQL,
    navigation.problem_sessions: navigation.PROBLEM_SESSIONS_SQL,
    navigation.page_transitions: navigation.TRANSITIONS_SQL,
    navigation.top_navigation_paths: navigation.TOP_PATHS_SQL,
    navigation.checkout_funnel: navigation.FUNNEL_SQL,
    navigation.traffic_source_conversions: navigation.SOURCE_CONVERSIONS_SQL,
    navigation.entry_exit_bounce_pages: navigation.ENTRIES_AND_EXITS_SQL,
    navigation.page_dwell_time: navigation.DWELL_TIMES_SQL,
    navigation.products_viewed_together: navigation.VIEWED_TOGETHER_SQL,
    page_graph.page_importance: page_graph.PAGE_IMPORTANCE_SQL,
    page_graph.click_depth_from_home: page_graph.CLICK_DEPTH_SQL,
    page_graph.checkout_reach_probability: page_graph.REACH_PROBABILITY_SQL,
    bots.peak_click_rate: bots.PEAK_RATES_SQL,
    bots.regular_cadence_users: bots.REGULAR_CADENCE_SQL,
    bots.address_identity_churn: bots.IDENTITY_CHURN_SQL,
    bots.page_clicks_without_bots: bots.HUMAN_AND_BOT_CLICKS_SQL,
    bots.user_address_clusters: bots.ADDRESS_CLUSTERS_SQL,
    models.navigation_anomaly_scores: models.SESSION_SURPRISE_SQL,
}

parametrize_plans = pytest.mark.parametrize(
    "plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__
)


@pytest.fixture(scope="module")
def runs(request, spark, threads, shop_dir, awkward_dir, empty_dir):
    """Submit each selected plan on each dataset and return futures keyed by (plan, data_dir)."""

    def run_plan(plan, data_dir):
        return plan(spark, data_dir).toArrow()

    selected = (
        item.callspec.params["plan"]
        for item in request.session.items
        if item.module is request.module
    )
    cases = product(dict.fromkeys(selected), (shop_dir, awkward_dir, empty_dir))
    return {case: threads.submit(run_plan, *case) for case in cases}


@parametrize_plans
def test_matches_sql_on_shop_traffic(runs, plan, shop_dir):
    assert_matches_sql(runs[plan, shop_dir].result(), SQL_BY_PLAN[plan], shop_dir)


@parametrize_plans
def test_matches_sql_on_edge_cases(runs, plan, awkward_dir):
    result = runs[plan, awkward_dir].result()
    assert result.num_rows > 0
    assert_matches_sql(result, SQL_BY_PLAN[plan], awkward_dir)


@parametrize_plans
def test_matches_sql_without_traffic(runs, plan, empty_dir):
    assert_matches_sql(runs[plan, empty_dir].result(), SQL_BY_PLAN[plan], empty_dir)
