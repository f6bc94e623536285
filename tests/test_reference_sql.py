"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from oracle import compare
from tidewatch.operators import audits_sql, collisions_sql, proximity_sql, tracks_sql
from tidewatch.plans import jobs

CASES = {
    "typed_positions": (jobs.typed_positions, tracks_sql.TYPED_POSITIONS),
    "area_extract": (jobs.area_extract, tracks_sql.AREA_EXTRACT),
    "dedupe_positions": (jobs.dedupe_positions, tracks_sql.DEDUPE_POSITIONS),
    "track_kinematics": (jobs.track_kinematics, tracks_sql.TRACK_KINEMATICS),
    "clean_tracks": (jobs.clean_tracks, tracks_sql.CLEAN_TRACKS),
    "spacetime_index": (jobs.spacetime_index, proximity_sql.SPACETIME_INDEX),
    "all_encounter_pairs": (jobs.all_encounter_pairs, proximity_sql.ALL_ENCOUNTER_PAIRS),
    "ranked_candidates": (jobs.ranked_candidates, proximity_sql.RANKED_CANDIDATES),
    "candidate_support": (jobs.candidate_support, proximity_sql.CANDIDATE_SUPPORT),
    "closest_supported_event": (jobs.closest_supported_event, proximity_sql.CLOSEST_SUPPORTED_EVENT),
    "selected_trajectory": (jobs.selected_trajectory, proximity_sql.SELECTED_TRAJECTORY),
    "event_summary": (jobs.event_summary, proximity_sql.EVENT_SUMMARY),
    "stage_counts": (jobs.stage_counts, proximity_sql.STAGE_COUNTS),
    "vessel_pair_closest_approach": (jobs.vessel_pair_closest_approach, proximity_sql.VESSEL_PAIR_CLOSEST_APPROACH),
    "nearest_encounter_per_vessel": (jobs.nearest_encounter_per_vessel, proximity_sql.NEAREST_ENCOUNTER_PER_VESSEL),
    "daily_encounter_summary": (jobs.daily_encounter_summary, proximity_sql.DAILY_ENCOUNTER_SUMMARY),
    "encounter_hotspots": (jobs.encounter_hotspots, proximity_sql.ENCOUNTER_HOTSPOTS),
    "all_supported_encounters": (jobs.all_supported_encounters, proximity_sql.ALL_SUPPORTED_ENCOUNTERS),
    "track_polylines": (jobs.track_polylines, proximity_sql.TRACK_POLYLINES),
    "encounter_episodes": (jobs.encounter_episodes, audits_sql.ENCOUNTER_EPISODES),
    "cleaning_rejections": (jobs.cleaning_rejections, audits_sql.CLEANING_REJECTIONS),
    "mmsi_validity_audit": (jobs.mmsi_validity_audit, audits_sql.MMSI_VALIDITY_AUDIT),
    "timestamp_format_audit": (jobs.timestamp_format_audit, audits_sql.TIMESTAMP_FORMAT_AUDIT),
    "late_report_audit": (jobs.late_report_audit, audits_sql.LATE_REPORT_AUDIT),
    "duplicate_report_audit": (jobs.duplicate_report_audit, audits_sql.DUPLICATE_REPORT_AUDIT),
    "quarantine_bad_reports": (jobs.quarantine_bad_reports, audits_sql.QUARANTINE_BAD_REPORTS),
    "ingest_reconciliation": (jobs.ingest_reconciliation, audits_sql.INGEST_RECONCILIATION),
    "area_config_validation": (jobs.area_config_validation, audits_sql.AREA_CONFIG_VALIDATION),
    "reporting_gaps": (jobs.reporting_gaps, audits_sql.REPORTING_GAPS),
    "voyage_segments": (jobs.voyage_segments, audits_sql.VOYAGE_SEGMENTS),
    "traffic_density_grid": (jobs.traffic_density_grid, audits_sql.TRAFFIC_DENSITY_GRID),
    "hourly_area_traffic": (jobs.hourly_area_traffic, audits_sql.HOURLY_AREA_TRAFFIC),
    "vessel_identity_changes": (jobs.vessel_identity_changes, audits_sql.VESSEL_IDENTITY_CHANGES),
    "vessel_static_profile": (jobs.vessel_static_profile, audits_sql.VESSEL_STATIC_PROFILE),
    "speed_profile_by_ship_type": (jobs.speed_profile_by_ship_type, audits_sql.SPEED_PROFILE_BY_SHIP_TYPE),
    "vessel_daily_summary": (jobs.vessel_daily_summary, audits_sql.VESSEL_DAILY_SUMMARY),
    "encounter_time_series": (jobs.encounter_time_series, audits_sql.ENCOUNTER_TIME_SERIES),
    "unidentified_report_recovery": (jobs.unidentified_report_recovery, audits_sql.UNIDENTIFIED_REPORT_RECOVERY),
    "collision_course_warnings": (jobs.collision_course_warnings, collisions_sql.COLLISION_COURSE_WARNINGS),
    "collision_aftermath": (jobs.collision_aftermath, collisions_sql.COLLISION_AFTERMATH),
    "encounter_type_matrix": (jobs.encounter_type_matrix, audits_sql.ENCOUNTER_TYPE_MATRIX),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    ok, message = compare(job(spark, folder), folder, sql)
    assert ok, message
