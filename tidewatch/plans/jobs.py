"""Ready-made jobs over a folder of stored tables.

Each function takes a Spark session and the folder holding the tables
(``ais_reports.parquet`` and, where needed, ``position_store``,
``ingest_log`` and ``search_areas``), runs one job with the default
parameters of the December 2021 search around 55.225 N, 14.245 E, and
returns its result as a lazy DataFrame. Jobs that write something take the
place for it as ``output`` and replace what an earlier run left there. Without
it they write to a new folder in the cluster's shared folder, which is removed
when the session ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_SEARCH as S
from tidewatch.operators import (
    areas, audits, collisions, encounters, graph, jumps, learning, motion, proximity, reports, segments, shapes, store, support,
    tracks, traffic,
)
from tidewatch.plans.encounter_job import encounter_tables, run_encounter_job
from tidewatch.plans.encounter_refresh import refresh_encounters
from tidewatch.sources.positions import POSITION_COLUMNS, typed_once
from tidewatch.sources.positions import typed_positions as type_reports
from tidewatch.sources.sinks import checkpoint_root, run_folder, stored, write_json_document, write_single_csv, write_table
from tidewatch.sources.tables import INGEST_LOG, POSITION_STORE, SEARCH_AREAS, read_reports, read_table


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return type_reports(read_reports(spark, folder))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.clean_tracks(_typed(spark, folder), S)


def _clean_once(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tracks checkpointed to the shared folder, for jobs that read them more than once.

    Each reading branch prunes different columns, so Spark could not reuse
    one computation of the tracks; a checkpoint computes them once and cuts
    the lineage, so a lost executor does not redo the cleaning either.
    """
    checkpoint_root(spark)
    return _clean(spark, folder).checkpoint()


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return proximity.encounter_pairs(_clean(spark, folder), S.area, S.proximity)


def _published(df: DataFrame, output: str | None, write: Callable[[DataFrame, str], None]) -> DataFrame:
    """Write a result to ``output`` and return it, worked out once."""
    rows = stored(df)
    write(rows, output or run_folder(df.sparkSession))
    return rows


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_reports(spark, folder)
    return traffic.vessel_static_profile(typed_once(raw, carry=("mobile_type",)))


# Loading and typing


def typed_positions(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder).select(*POSITION_COLUMNS)


def ais_csv_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return store.write_ingest(read_reports(spark, folder), S.period, output or run_folder(spark))


def quarantine_bad_reports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    listed = audits.quarantine_bad_reports(read_reports(spark, folder), keep_raw=True)
    return _published(listed, output, write_table).select("line_id", "source_file", "bad_fields")


def incremental_file_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    log = read_table(spark, folder, INGEST_LOG)
    return store.incremental_file_load(read_reports(spark, folder), log, S.period, output or run_folder(spark))


def position_store_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The store at ``output`` starts as a copy of the folder's own and is merged in place."""
    output = output or run_folder(spark)
    read_table(spark, folder, POSITION_STORE).write.mode("ignore").parquet(output)
    return store.position_store_upsert(output, read_reports(spark, folder))


# Cleaning


def area_extract(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.area_extract(_typed(spark, folder), S.area, S.period)


def dedupe_positions(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.dedupe_positions(_typed(spark, folder))


def track_kinematics(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.track_kinematics(_typed(spark, folder), S)


def clean_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def iterative_jump_removal(spark: SparkSession, folder: str) -> DataFrame:
    return jumps.iterative_jump_removal(tracks.track_kinematics(_typed(spark, folder), S), S.cleaning.max_implied_sog_kn)


def cleaning_rejections(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return _published(tracks.cleaning_rejections(_typed(spark, folder), S), output, write_table)


def spacetime_index(spark: SparkSession, folder: str) -> DataFrame:
    return proximity.spacetime_index(_clean(spark, folder), S.area)


# Encounter search


def all_encounter_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return _pairs(spark, folder)


def ranked_candidates(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return _published(proximity.search_candidates(_clean(spark, folder), S), output, write_single_csv)


def candidate_support(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean_once(spark, folder)
    return support.candidate_support(proximity.search_candidates(clean, S), clean, S.support)


def closest_supported_event(spark: SparkSession, folder: str) -> DataFrame:
    return encounter_tables(read_reports(spark, folder), S, reuse=True).event


def selected_trajectory(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return _published(encounter_tables(read_reports(spark, folder), S, reuse=True).trajectory, output, write_single_csv)


def event_summary(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return _published(encounter_tables(read_reports(spark, folder), S, reuse=True).summary, output, write_json_document)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return encounter_tables(read_reports(spark, folder), S, reuse=True).stages


def track_polylines(spark: SparkSession, folder: str) -> DataFrame:
    return encounter_tables(read_reports(spark, folder), S, reuse=True).polylines


def closest_encounter_search(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return run_encounter_job(read_reports(spark, folder), output or run_folder(spark), S)


def all_supported_encounters(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean_once(spark, folder)
    pairs = proximity.encounter_pairs(clean, S.area, S.proximity)
    return support.all_supported_encounters(pairs, clean, S.support, S.proximity.max_separation_m)


def collision_course_warnings(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean_once(spark, folder)
    return collisions.collision_course_warnings(clean, proximity.encounter_pairs(clean, S.area, S.proximity), S)


def collision_aftermath(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    episodes = encounters.episode_moments(_pairs(spark, folder)).checkpoint()
    return collisions.collision_aftermath(episodes, _typed(spark, folder), S.cleaning)


def daily_encounter_refresh(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return refresh_encounters(read_reports(spark, folder), output or run_folder(spark), S)


def event_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean_once(spark, folder)
    pairs = proximity.encounter_pairs(clean, S.area, S.proximity)
    judged = support.all_supported_encounters(pairs, clean, S.support, S.proximity.max_separation_m)
    return support.event_trajectories(judged, clean, S.support)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.threshold_sweep(_clean_once(spark, folder), S)


# Encounter summaries


def vessel_pair_closest_approach(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.vessel_pair_closest_approach(_pairs(spark, folder))


def encounter_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.encounter_episodes(_pairs(spark, folder))


def encounter_time_series(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.encounter_time_series(encounters.encounter_episodes(_pairs(spark, folder)))


def nearest_encounter_per_vessel(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.nearest_encounter_per_vessel(_pairs(spark, folder))


def daily_encounter_summary(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.daily_encounter_summary(_pairs(spark, folder), S.proximity.max_separation_m)


def encounter_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return encounters.encounter_hotspots(_pairs(spark, folder))


def encounter_type_matrix(spark: SparkSession, folder: str) -> DataFrame:
    closest = encounters.vessel_pair_closest_approach(_pairs(spark, folder))
    return encounters.encounter_type_matrix(closest, _profiles(spark, folder))


def encounter_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.encounter_graph_components(encounters.vessel_pair_closest_approach(_pairs(spark, folder)))


# Tracks and traffic


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return segments.reporting_gaps(_clean(spark, folder))


def voyage_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.voyage_segments(_clean(spark, folder))


def resampled_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return segments.resampled_tracks(_clean(spark, folder))


def traffic_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.traffic_density_grid(_clean(spark, folder))


def hourly_area_traffic(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed(spark, folder)
    area_rows = tracks.area_extract(typed, S.area, S.period)
    return traffic.hourly_area_traffic(area_rows, tracks.clean_tracks(typed, S), S.period)


def vessel_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed(spark, folder)
    area_rows = tracks.area_extract(typed, S.area, S.period)
    return traffic.vessel_daily_summary(area_rows, tracks.clean_tracks(typed, S))


def vessel_static_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _profiles(spark, folder)


def vessel_identity_changes(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.vessel_identity_changes(_typed(spark, folder), S.period)


def speed_profile_by_ship_type(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.speed_profile_by_ship_type(_clean(spark, folder), _profiles(spark, folder))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_speed_quantiles(_clean(spark, folder), _profiles(spark, folder))


def approx_distinct_vessels_daily(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_distinct_vessels_daily(_typed(spark, folder))


def approx_busy_cells(spark: SparkSession, folder: str) -> DataFrame:
    return audits.busy_cells(_typed(spark, folder))


# Audits


def mmsi_validity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.mmsi_validity_audit(read_reports(spark, folder))


def unidentified_report_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unidentified_report_recovery(read_reports(spark, folder))


def timestamp_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.timestamp_format_audit(read_reports(spark, folder))


def late_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_report_audit(read_reports(spark, folder))


def duplicate_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_report_audit(_typed(spark, folder))


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audits.ingest_reconciliation(read_reports(spark, folder), read_table(spark, folder, INGEST_LOG))


# Many areas


def area_config_validation(spark: SparkSession, folder: str) -> DataFrame:
    return areas.area_config_validation(read_table(spark, folder, SEARCH_AREAS))


def multi_area_closest_event(spark: SparkSession, folder: str) -> DataFrame:
    return areas.multi_area_closest_event(_typed(spark, folder), read_table(spark, folder, SEARCH_AREAS), S)


def area_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return areas.area_stage_counts(_typed(spark, folder), read_table(spark, folder, SEARCH_AREAS), S)


# Motion analyses


def cpa_interpolated(spark: SparkSession, folder: str) -> DataFrame:
    return motion.cpa_interpolated(_clean(spark, folder), S)


def track_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return motion.track_anomaly_scores(_clean(spark, folder))


def anchorage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return motion.anchorage_clusters(_typed(spark, folder).where(tracks.is_valid()))


def port_to_port_voyages(spark: SparkSession, folder: str) -> DataFrame:
    calls = motion.anchorage_reports(_typed(spark, folder).where(tracks.is_valid()))
    return motion.port_to_port_voyages(calls, S.cleaning.max_implied_sog_kn, S.layout.chunk_s)


def track_simplification(spark: SparkSession, folder: str) -> DataFrame:
    return shapes.track_simplification(_clean(spark, folder))


def ship_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return learning.ship_type_classifier(_clean(spark, folder), _profiles(spark, folder))
