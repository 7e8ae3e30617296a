"""Runnable jobs: each reads the stored tables under ``base`` and returns the result.

Every job takes ``(spark, base)``, where ``base`` is a folder holding the
tables as ``<name>.parquet``.  The jobs wire the table scans to the analyses
in :mod:`matchlens.operators`; jobs with side effects (written tables, CSV
folders, streams) write under a fresh folder below the session's shared
folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.functions.markers import normalize_missing
from matchlens.schema import MATCH_COLUMN_NAMES
from matchlens.operators import (cohorts, curation, drafts, heroes, histories, maps, outcomes, players, quality, records,
                                 seasons, sketches, spells, strength, teams)
from matchlens.sources import tables
from matchlens.sources import uploads as upl

DEFAULT_COHORT = "cohort_1"


def _matches(spark: SparkSession, base: str) -> DataFrame:
    return tables.scan_matches(spark, base)


def _normalized(spark: SparkSession, base: str) -> DataFrame:
    return normalize_missing(tables.scan_matches(spark, base))


# ---------------------------------------------------------------- teams

def team_phase_win_rate(spark: SparkSession, base: str) -> DataFrame:
    return teams.team_phase_win_rate(_matches(spark, base))


def team_map_win_rate(spark: SparkSession, base: str) -> DataFrame:
    return teams.team_map_win_rate(_matches(spark, base))


def team_round_win_rate(spark: SparkSession, base: str) -> DataFrame:
    return teams.team_round_win_rate(_matches(spark, base))


def match_win_rate(spark: SparkSession, base: str) -> DataFrame:
    return teams.match_win_rate(_matches(spark, base))


def team_map_play_counts(spark: SparkSession, base: str) -> DataFrame:
    return teams.team_map_play_counts(_matches(spark, base))


def team_map_pool_gaps(spark: SparkSession, base: str) -> DataFrame:
    return teams.team_map_pool_gaps(_matches(spark, base), tables.map_pool(spark, base))


def team_pair_records(spark: SparkSession, base: str) -> DataFrame:
    return teams.team_pair_records(_normalized(spark, base))


def team_series_standings(spark: SparkSession, base: str) -> DataFrame:
    return teams.team_series_standings(_normalized(spark, base))


# ---------------------------------------------------------------- heroes

def hero_ban_frequency(spark: SparkSession, base: str) -> DataFrame:
    return heroes.hero_ban_frequency(_matches(spark, base), tables.hero_catalog(spark, base))


def top_banned_heroes(spark: SparkSession, base: str) -> DataFrame:
    return heroes.top_banned_heroes(_normalized(spark, base))


def hero_pick_ban_rates(spark: SparkSession, base: str) -> DataFrame:
    return heroes.hero_pick_ban_rates(_matches(spark, base), tables.hero_catalog(spark, base))


def hero_phase_pick_ban_rates(spark: SparkSession, base: str) -> DataFrame:
    return heroes.hero_phase_pick_ban_rates(_matches(spark, base), tables.hero_catalog(spark, base))


def hero_switch_frequency(spark: SparkSession, base: str) -> DataFrame:
    return heroes.hero_switch_frequency(_matches(spark, base))


def top_used_heroes(spark: SparkSession, base: str) -> DataFrame:
    return heroes.top_used_heroes(_normalized(spark, base))


def hero_win_rate(spark: SparkSession, base: str) -> DataFrame:
    return heroes.hero_win_rate(_matches(spark, base))


def hero_win_rate_stripped(spark: SparkSession, base: str) -> DataFrame:
    return heroes.hero_win_rate_stripped(_normalized(spark, base))


def hero_map_type_win_rate(spark: SparkSession, base: str) -> DataFrame:
    return heroes.hero_map_type_win_rate(_matches(spark, base))


def player_versatility(spark: SparkSession, base: str) -> DataFrame:
    return heroes.player_versatility(_matches(spark, base))


def heroes_never_picked(spark: SparkSession, base: str) -> DataFrame:
    return heroes.heroes_never_picked(_matches(spark, base), tables.hero_catalog(spark, base))


def starting_compositions(spark: SparkSession, base: str) -> DataFrame:
    return heroes.starting_compositions(_matches(spark, base))


def hero_pair_synergy(spark: SparkSession, base: str) -> DataFrame:
    return heroes.hero_pair_synergy(_matches(spark, base))


def hero_role_inference(spark: SparkSession, base: str) -> DataFrame:
    return heroes.hero_role_inference(_matches(spark, base), tables.hero_catalog(spark, base))


def unknown_hero_tokens(spark: SparkSession, base: str) -> DataFrame:
    return heroes.unknown_hero_tokens(_matches(spark, base), tables.hero_catalog(spark, base))


def role_hero_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return heroes.role_hero_mismatch(_matches(spark, base), tables.hero_catalog(spark, base))


# ---------------------------------------------------------------- players

def top_players(spark: SparkSession, base: str) -> DataFrame:
    return players.top_players(_matches(spark, base))


def player_hero_picks(spark: SparkSession, base: str) -> DataFrame:
    return players.player_hero_picks(_matches(spark, base))


def top_players_by_damage(spark: SparkSession, base: str) -> DataFrame:
    return players.top_players_by_metric(_normalized(spark, base), "damage")


def top_players_by_healing(spark: SparkSession, base: str) -> DataFrame:
    return players.top_players_by_metric(_normalized(spark, base), "healing")


def top_players_by_elim(spark: SparkSession, base: str) -> DataFrame:
    return players.top_players_by_metric(_normalized(spark, base), "elim")


def player_kda(spark: SparkSession, base: str) -> DataFrame:
    return players.player_kda(_matches(spark, base))


def player_hero_performance(spark: SparkSession, base: str) -> DataFrame:
    return players.player_hero_performance(_matches(spark, base))


# ---------------------------------------------------------------- maps

def avg_map_duration(spark: SparkSession, base: str) -> DataFrame:
    return maps.avg_map_duration(_matches(spark, base))


def avg_ultimates_by_role(spark: SparkSession, base: str) -> DataFrame:
    return maps.avg_ultimates_by_role(_matches(spark, base))


def max_ultimate_rows(spark: SparkSession, base: str) -> DataFrame:
    return maps.max_ultimate_rows(_matches(spark, base))


def longest_shortest_maps(spark: SparkSession, base: str) -> DataFrame:
    return maps.longest_shortest_maps(_matches(spark, base))


def map_duration_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return maps.map_duration_conflicts(_matches(spark, base))


def map_result_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return maps.map_result_conflicts(_matches(spark, base))


# ---------------------------------------------------------------- cohorts

def cohort_matchups(spark: SparkSession, base: str, cohort: str = DEFAULT_COHORT) -> DataFrame:
    return cohorts.cohort_matchups(_matches(spark, base), tables.cohort_teams(spark, base, cohort))


def cohort_avg_ultimates(spark: SparkSession, base: str, cohort: str = DEFAULT_COHORT) -> DataFrame:
    return cohorts.cohort_avg_ultimates(_matches(spark, base), tables.cohort_teams(spark, base, cohort))


def cohort_head_to_head(spark: SparkSession, base: str, cohort: str = DEFAULT_COHORT) -> DataFrame:
    return cohorts.cohort_head_to_head(_matches(spark, base), tables.cohort_teams(spark, base, cohort))


# ---------------------------------------------------------------- map winners

def normalize_missing_markers(spark: SparkSession, base: str) -> DataFrame:
    return _normalized(spark, base)


def map_winners(spark: SparkSession, base: str) -> DataFrame:
    return outcomes.map_winners(_normalized(spark, base))


def with_won_flag(spark: SparkSession, base: str) -> DataFrame:
    return outcomes.with_won_flag(_normalized(spark, base))


def team_map_win_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Team-by-map grid of won shares, one row per team and map it has rows on."""
    return outcomes.team_map_won_rates(_normalized(spark, base))


def team_phase_won_rate(spark: SparkSession, base: str) -> DataFrame:
    return outcomes.won_rate_by(_normalized(spark, base), ["team", "match_phase"])


# ---------------------------------------------------------------- quality

def column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return quality.column_null_profile(_matches(spark, base))


def repeated_rows_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.repeated_rows_report(_matches(spark, base))


# ---------------------------------------------------------------- sketches

def approx_players_per_hero(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_players_per_hero(_matches(spark, base))


def damage_quantiles_by_role(spark: SparkSession, base: str) -> DataFrame:
    return sketches.damage_quantiles_by_role(_matches(spark, base))


def approx_hero_usage_heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_hero_usage_heavy_hitters(_matches(spark, base))


# ---------------------------------------------------------------- uploads

def ingest_score_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Parse the uploads, write the typed table and the quarantine, return the table as written."""
    from matchlens.session import run_dir

    from pyspark.sql import functions as F

    out = run_dir(spark, "ingest_score_uploads")
    # Parse once; both outputs are written from the same parsed lines.
    parsed = upl.parse_upload_lines(upl.latest_deliveries(tables.upload_lines(spark, base))).persist()
    try:
        (parsed.where(F.col("reason").isNull()).select(*upl.UPLOAD_KEY, *MATCH_COLUMN_NAMES)
         .write.parquet(f"{out}/player_maps"))
        (parsed.where(F.col("reason").isNotNull()).select(*upl.UPLOAD_KEY, "reason", "line")
         .write.parquet(f"{out}/quarantine"))
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/player_maps")


def upload_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return upl.upload_quarantine(tables.upload_lines(spark, base))


def deduplicate_match_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the match table without repeated rows and return it as written."""
    from matchlens.schema import MATCH_SCHEMA
    from matchlens.session import run_dir

    out = run_dir(spark, "deduplicate_match_table")
    quality.deduplicate_matches(_matches(spark, base)).write.parquet(out)
    return spark.read.schema(MATCH_SCHEMA).parquet(out)


def load_match_csv(spark: SparkSession, files: str) -> DataFrame:
    """Load match CSV ``files`` (a path or pattern), write the typed match table and return it as written.

    Files without all match columns and rows cut short are printed and left out.
    """
    from matchlens.schema import MATCH_SCHEMA
    from matchlens.session import run_dir
    from matchlens.sources.files import read_matches_csv

    out = run_dir(spark, "load_match_csv")
    loaded = read_matches_csv(spark, files, multi_line=True)
    normalize_missing(loaded.matches).write.parquet(f"{out}/matches")
    for row in loaded.refused.toLocalIterator():
        print(f"refused, a column is missing: {row['file']}")
    # Written first, in parallel: an iterator over the CSV files themselves would parse them one after the other.
    loaded.incomplete.write.parquet(f"{out}/incomplete")
    for row in spark.read.schema(loaded.incomplete.schema).parquet(f"{out}/incomplete").toLocalIterator():
        print(f"left out, a row has too few or too many cells: {row['file']}: {row['row']}")
    return spark.read.schema(MATCH_SCHEMA).parquet(f"{out}/matches")


def curated_match_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the match table with corrected names and labels and return it as written."""
    from matchlens.schema import MATCH_SCHEMA
    from matchlens.session import run_dir

    out = run_dir(spark, "curated_match_table")
    curation.curate_matches(_normalized(spark, base), tables.hero_catalog(spark, base)).write.parquet(out)
    return spark.read.schema(MATCH_SCHEMA).parquet(out)


def map_records(spark: SparkSession, base: str) -> DataFrame:
    """Write one settled record per map and return the table as written."""
    from matchlens.session import run_dir

    out = run_dir(spark, "map_records")
    records.map_records(_normalized(spark, base), tables.read_table(spark, base, "match_schedule")).write.parquet(out)
    return spark.read.parquet(out)


def team_ban_impact(spark: SparkSession, base: str) -> DataFrame:
    return records.team_ban_impact(_normalized(spark, base), tables.hero_catalog(spark, base))


def export_team_phase_win_rate(spark: SparkSession, base: str) -> DataFrame:
    """Write the team and phase win rates as CSV, read them back and check they are equal.

    The rates are computed once into a Parquet copy in the run folder; the
    CSV is written from that copy and compared with it, so the match table
    is scanned once rather than for the write and for each comparison.
    """
    from matchlens.session import run_dir
    from matchlens.sources.files import export_result

    out = run_dir(spark, "export_team_phase_win_rate")
    teams.team_phase_win_rate(_matches(spark, base)).write.parquet(f"{out}/computed")
    computed = spark.read.parquet(f"{out}/computed")
    back = export_result(computed, f"{out}/csv")
    missing = computed.exceptAll(back).limit(1).count() + back.exceptAll(computed).limit(1).count()
    if missing:
        raise RuntimeError("CSV round trip of team_phase_win_rate changed its rows")
    return back


# ---------------------------------------------------------------- streams

def _stream_state(spark: SparkSession, job: str) -> str:
    from matchlens.session import run_dir

    return run_dir(spark, job)


def upload_daily_volume(spark: SparkSession, base: str) -> DataFrame:
    from matchlens.streaming import uploads as st

    return st.upload_daily_volume(spark, tables.table_path(base, "scoreboard_csv"),
                                  _stream_state(spark, "upload_daily_volume"))


def stream_team_win_rows(spark: SparkSession, base: str) -> DataFrame:
    from matchlens.streaming import uploads as st

    return st.stream_team_win_rows(spark, tables.table_path(base, "scoreboard_csv"),
                                   _stream_state(spark, "stream_team_win_rows"))


def upload_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    from matchlens.streaming import uploads as st

    return st.upload_stream_upsert(spark, tables.table_path(base, "scoreboard_csv"),
                                   _stream_state(spark, "upload_stream_upsert"))


# ---------------------------------------------------------------- reports and models

def sql_findings_report(spark: SparkSession, base: str) -> DataFrame:
    from matchlens.plans import reports
    from matchlens.session import run_dir

    return reports.sql_findings_report(spark, base, run_dir(spark, "sql_findings_report"))


def figure_data_report(spark: SparkSession, base: str) -> DataFrame:
    from matchlens.plans import reports
    from matchlens.session import run_dir

    return reports.figure_data_report(spark, base, run_dir(spark, "figure_data_report"))


def team_strength_ratings(spark: SparkSession, base: str) -> DataFrame:
    from matchlens.operators import ratings
    from matchlens.session import run_dir

    return ratings.team_strength_ratings(_normalized(spark, base), tables.read_table(spark, base, "match_schedule"),
                                         run_dir(spark, "team_strength_ratings"))


def map_outcome_model(spark: SparkSession, base: str) -> DataFrame:
    """Learn from the season's matches before October, write the predictions for later ones and print their log loss."""
    from datetime import datetime, timezone

    from matchlens.operators import models
    from matchlens.session import run_dir

    out = run_dir(spark, "map_outcome_model")
    season = normalize_missing(tables.read_table(spark, base, "season2_maps"))
    models.predict_map_outcomes(season, tables.read_table(spark, base, "match_schedule"),
                                datetime(2026, 10, 1, tzinfo=timezone.utc)).write.parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    judged = models.mean_log_loss(predictions).first()
    print(f"predictions judged: {judged['judged']}, mean log loss: {judged['log_loss']}")
    return predictions


def _second_season(spark: SparkSession, base: str) -> DataFrame:
    return normalize_missing(tables.read_table(spark, base, "season2_maps"))


def _schedule(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "match_schedule")


def _both_seasons(spark: SparkSession, base: str) -> DataFrame:
    return _normalized(spark, base).unionByName(_second_season(spark, base))


def match_previews(spark: SparkSession, base: str) -> DataFrame:
    return histories.match_previews(_both_seasons(spark, base), _schedule(spark, base))


def team_win_streaks(spark: SparkSession, base: str) -> DataFrame:
    return spells.team_win_streaks(_both_seasons(spark, base), _schedule(spark, base))


def player_team_spells(spark: SparkSession, base: str) -> DataFrame:
    return spells.player_team_spells(_both_seasons(spark, base), _schedule(spark, base))


def match_rosters(spark: SparkSession, base: str) -> DataFrame:
    return spells.match_rosters(_both_seasons(spark, base), _schedule(spark, base))


def player_game_log(spark: SparkSession, base: str) -> DataFrame:
    """Write the career logs of all players over both seasons and return them as written."""
    from matchlens.session import run_dir

    out = run_dir(spark, "player_game_log")
    histories.player_game_log(_both_seasons(spark, base), _schedule(spark, base)).write.parquet(out)
    return spark.read.parquet(out)


def season_shift_report(spark: SparkSession, base: str) -> DataFrame:
    return seasons.season_shift_report(_normalized(spark, base), _second_season(spark, base), tables.hero_catalog(spark, base))


def draft_rules(spark: SparkSession, base: str) -> DataFrame:
    return drafts.draft_rules(_normalized(spark, base), tables.hero_catalog(spark, base))


def hero_switch_paths(spark: SparkSession, base: str) -> DataFrame:
    return drafts.hero_switch_paths(_normalized(spark, base), tables.hero_catalog(spark, base))


def player_adjusted_impact(spark: SparkSession, base: str) -> DataFrame:
    return strength.player_adjusted_impact(_second_season(spark, base))


def match_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Forecast the season's matches from October on, write the forecasts and print their mean log loss."""
    from datetime import datetime, timezone

    from matchlens.operators import models
    from matchlens.session import run_dir

    out = run_dir(spark, "match_forecasts_written")
    strength.match_forecasts(_second_season(spark, base), _schedule(spark, base),
                             datetime(2026, 10, 1, tzinfo=timezone.utc)).write.parquet(out)
    forecasts = spark.read.parquet(out)
    quality_row = models.mean_log_loss(forecasts.withColumnRenamed("team_a_won", "won")).first()
    print(f"forecasts judged: {quality_row['judged']}, mean log loss: {quality_row['log_loss']}")
    return forecasts


def player_style_clusters(spark: SparkSession, base: str) -> DataFrame:
    from matchlens.operators import models

    return models.player_style_clusters(_matches(spark, base))
