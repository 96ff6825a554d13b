"""Spark jobs against their reference SQL, on sf0.01 and on the odd-rows folder."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_rows, spark_rows
from landed import data_dir, duck_for
from grantflow.plans import calls_sql as CS
from grantflow.plans import feeds as K
from grantflow.plans import histories as H
from grantflow.plans import history_sql as HS
from grantflow.plans import network as N
from grantflow.plans import participation_sql as PS
from grantflow.plans import insights as I
from grantflow.plans import loads as L
from grantflow.plans import quality as Q
from grantflow.plans import quality_sql as QS
from grantflow.plans import jobs as J
from grantflow.plans import reports as R
from grantflow.streaming import incremental as ST

CASES = {
    "topic_versions": (H.topic_versions_at, HS.TOPIC_VERSIONS_SQL),
    "open_calls_by_day": (H.open_calls_by_day_at, HS.OPEN_CALLS_BY_DAY_SQL),
    "calendar_layout": (J.calendar_layout_at, HS.CALENDAR_LAYOUT_SQL),
    "funding_by_level": (I.funding_by_level_at, HS.FUNDING_BY_LEVEL_SQL),
    "org_partner_counts_by_programme": (N.org_partner_counts_by_programme_at, HS.ORG_PARTNER_COUNTS_BY_PROGRAMME_SQL),
    "potential_partners": (N.potential_partners_at, HS.POTENTIAL_PARTNERS_SQL),
    "participation_report": (R.participation_report_at, PS.PARTICIPATION_REPORT_SQL),
    "org_summary": (R.org_summary_at, PS.ORG_SUMMARY_SQL),
    "all_orgs_summary": (R.all_orgs_summary_at, PS.ALL_ORGS_SUMMARY_SQL),
    "country_summary": (R.country_summary_at, PS.COUNTRY_SUMMARY_SQL),
    "all_countries_summary": (R.all_countries_summary_at, PS.ALL_COUNTRIES_SUMMARY_SQL),
    "project_summary": (R.project_summary_at, PS.PROJECT_SUMMARY_SQL),
    "project_summary_by_id": (R.project_summary_by_id_at, PS.PROJECT_SUMMARY_BY_ID_SQL),
    "combine_programmes": (R.combine_programmes_at, PS.COMBINE_PROGRAMMES_SQL),
    "curated_projects": (R.curated_projects_at, PS.CURATED_PROJECTS_SQL),
    "attach_projects": (R.attach_projects_at, PS.ATTACH_PROJECTS_SQL),
    "country_names": (R.country_names_at, PS.COUNTRY_NAMES_SQL),
    "entity_links": (R.entity_links_at, PS.ENTITY_LINKS_SQL),
    "read_call_feed": (K.read_call_feed_at, CS.READ_CALL_FEED_SQL),
    "flatten_topics": (K.flatten_topics_at, CS.FLATTEN_TOPICS_SQL),
    "pillar_topics": (K.pillar_topics_at, CS.PILLAR_TOPICS_SQL),
    "topic_actions": (K.topic_actions_at, CS.TOPIC_ACTIONS_SQL),
    "calls_table": (K.calls_table_at, CS.CALLS_TABLE_SQL),
    "new_calls": (K.new_calls_at, CS.NEW_CALLS_SQL),
    "new_calls_count": (K.new_calls_count_at, CS.NEW_CALLS_COUNT_SQL),
    "latest_snapshot": (K.latest_snapshot_at, CS.LATEST_SNAPSHOT_SQL),
    "removed_calls": (K.removed_calls_at, CS.REMOVED_CALLS_SQL),
    "repeated_topics": (K.repeated_topics_at, CS.REPEATED_TOPICS_SQL),
    "cluster_topic_counts": (K.cluster_topic_counts_at, CS.CLUSTER_TOPIC_COUNTS_SQL),
    "new_calls_by_cluster": (K.new_calls_by_cluster_at, CS.NEW_CALLS_BY_CLUSTER_SQL),
    "open_calls_on_date": (K.open_calls_on_date_at, CS.OPEN_CALLS_ON_DATE_SQL),
    "topic_dates": (K.topic_dates_at, CS.TOPIC_DATES_SQL),
    "call_identifier_parts": (K.call_identifier_parts_at, CS.CALL_IDENTIFIER_PARTS_SQL),
    "topic_destinations": (K.topic_destinations_at, CS.TOPIC_DESTINATIONS_SQL),
    "cluster_attributes": (K.cluster_attributes_at, CS.CLUSTER_ATTRIBUTES_SQL),
    "snapshot_history": (K.snapshot_history_at, CS.SNAPSHOT_HISTORY_SQL),
    "topic_first_seen": (K.topic_first_seen_at, CS.TOPIC_FIRST_SEEN_SQL),
    "call_years": (K.call_years_at, CS.CALL_YEARS_SQL),
    "call_calendar": (K.call_calendar_at, CS.CALL_CALENDAR_SQL),
    "assign_calendar_years": (K.assign_calendar_years_at, CS.ASSIGN_CALENDAR_YEARS_SQL),
    "calendar_bars": (K.calendar_bars_at, CS.CALENDAR_BARS_SQL),
    "calendar_extent": (K.calendar_extent_at, CS.CALENDAR_EXTENT_SQL),
    "calendar_month_bands": (K.calendar_month_bands_at, CS.CALENDAR_MONTH_BANDS_SQL),
    "calendar_year_boundaries": (K.calendar_year_boundaries_at, CS.CALENDAR_YEAR_BOUNDARIES_SQL),
    "deadlines_by_month": (K.deadlines_by_month_at, CS.DEADLINES_BY_MONTH_SQL),
    "orphan_participations": (Q.orphan_participations_at, QS.ORPHAN_PARTICIPATIONS_SQL),
    "repeated_project_ids": (Q.repeated_project_ids_at, QS.REPEATED_PROJECT_IDS_SQL),
    "money_parse_failures": (Q.money_parse_failures_at, QS.MONEY_PARSE_FAILURES_SQL),
    "org_name_variants": (Q.org_name_variants_at, QS.ORG_NAME_VARIANTS_SQL),
    "repeated_participation_rows": (Q.repeated_participation_rows_at, QS.REPEATED_PARTICIPATION_ROWS_SQL),
    "acronym_collisions": (Q.acronym_collisions_at, QS.ACRONYM_COLLISIONS_SQL),
    "programme_overview": (Q.programme_overview_at, QS.PROGRAMME_OVERVIEW_SQL),
    "coordinator_countries": (I.coordinator_countries_at, QS.COORDINATOR_COUNTRIES_SQL),
    "sme_participation": (I.sme_participation_at, QS.SME_PARTICIPATION_SQL),
    "org_programme_continuity": (I.org_programme_continuity_at, QS.ORG_PROGRAMME_CONTINUITY_SQL),
    "top_funded_orgs": (I.top_funded_orgs_at, QS.TOP_FUNDED_ORGS_SQL),
    "country_collaboration_pairs": (I.country_collaboration_pairs_at, QS.COUNTRY_COLLABORATION_PAIRS_SQL),
    "programme_year_funding": (I.programme_year_funding_at, QS.PROGRAMME_YEAR_FUNDING_SQL),
    "selected_country_partners": (I.selected_country_partners_at, QS.SELECTED_COUNTRY_PARTNERS_SQL),
    "latest_loads": (L.latest_loads_at, QS.LATEST_LOADS_SQL),
    "org_partner_counts": (N.org_partner_counts_at, QS.ORG_PARTNER_COUNTS_SQL),
    "org_country_changes": (Q.org_country_changes_at, QS.ORG_COUNTRY_CHANGES_SQL),
    "selected_country_trend": (I.selected_country_trend_at, QS.SELECTED_COUNTRY_TREND_SQL),
    "write_snapshot": (L.write_snapshot_at, CS.WRITE_SNAPSHOT_SQL),
    "calls_update": (J.calls_update_at, CS.CALLS_UPDATE_SQL),
    "calls_feed_stream": (ST.calls_feed_stream_at, CS.CALLS_FEED_STREAM_SQL),
    "save_curated_tables": (L.save_curated_tables_at, QS.SAVE_CURATED_TABLES_SQL),
    "write_report_bundle": (L.write_report_bundle_at, QS.WRITE_REPORT_BUNDLE_SQL),
    "ledger_stream_latest": (ST.ledger_stream_latest_at, QS.LEDGER_STREAM_LATEST_SQL),
    "participation_stream_totals": (ST.participation_stream_totals_at, QS.PARTICIPATION_STREAM_TOTALS_SQL),
    "resolve_country_selectors": (R.resolve_country_selectors_at, PS.RESOLVE_COUNTRY_SELECTORS_SQL),
    "org_collaboration_components": (I.org_collaboration_components_at, QS.ORG_COLLABORATION_COMPONENTS_SQL),
    "topic_links": (K.topic_links_at, CS.TOPIC_LINKS_SQL),
    "topic_quarantine": (K.topic_quarantine_at, CS.TOPIC_QUARANTINE_SQL),
    "calls_with_funded_projects": (I.calls_with_funded_projects_at, CS.CALLS_WITH_FUNDED_PROJECTS_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks():
    return {f: duck_for(data_dir(f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, ducks, name, folder):
    job, sql = CASES[name]
    df = job(spark, data_dir(folder))
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(ducks[folder], sql, cols), f"{name}@{folder}")
