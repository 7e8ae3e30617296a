"""Report jobs that write many result sets at once.

``sql_findings_report`` writes the twenty SQL-defined analyses, each as its
own Parquet table in report order.  ``figure_data_report`` rebuilds the
data behind every chart (won rates, heatmap grid, bans, leaderboards, hero
usage) from the raw
uploads: the uploads are ingested once, normalised, flagged with map winners
and written as one table, from which each chart's table is computed.  Both
return one row per written table with its name, path and row count, read
back from what was written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.markers import normalize_missing
from matchlens.operators import cohorts, heroes, maps, outcomes, players, teams
from matchlens.sources import tables
from matchlens.sources.uploads import ingest_uploads


def write_tables(spark: SparkSession, results: dict[str, Callable[[], DataFrame]], out: str,
                 parallel: int = 4) -> DataFrame:
    """Write each result under ``out/<name>`` and summarise what was written.

    The writes are independent Spark jobs, submitted from up to ``parallel``
    driver threads so that small jobs share the cluster instead of queueing.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item: tuple[str, Callable[[], DataFrame]]) -> str:
        name, build = item
        build().write.parquet(f"{out}/{name}")
        return name

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        written = list(pool.map(write, results.items()))
    summaries = [spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(name).alias("table"), F.lit(f"{out}/{name}").alias("path"), "rows")
                 for name in written]
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


def sql_findings_report(spark: SparkSession, base: str, out: str, cohort: str = "cohort_1") -> DataFrame:
    """Write the twenty SQL analyses over the stored match table."""
    df = tables.scan_matches(spark, base)
    cat = tables.hero_catalog(spark, base)
    members = tables.cohort_teams(spark, base, cohort)
    results = {
        "team_phase_win_rate": lambda: teams.team_phase_win_rate(df, ordered=True),
        "team_map_win_rate": lambda: teams.team_map_win_rate(df, ordered=True),
        "hero_ban_frequency": lambda: heroes.hero_ban_frequency(df, cat, ordered=True),
        "top_players": lambda: players.top_players(df),
        "player_hero_picks": lambda: players.player_hero_picks(df, ordered=True),
        "hero_win_rate": lambda: heroes.hero_win_rate(df, ordered=True),
        "hero_switch_frequency": lambda: heroes.hero_switch_frequency(df, ordered=True),
        "match_win_rate": lambda: teams.match_win_rate(df, ordered=True),
        "player_versatility": lambda: heroes.player_versatility(df, ordered=True),
        "heroes_never_picked": lambda: heroes.heroes_never_picked(df, cat).orderBy("hero"),
        "starting_compositions": lambda: heroes.starting_compositions(df, ordered=True),
        "team_round_win_rate": lambda: teams.team_round_win_rate(df, ordered=True),
        "avg_map_duration": lambda: maps.avg_map_duration(df, ordered=True),
        "avg_ultimates_by_role": lambda: maps.avg_ultimates_by_role(df, ordered=True),
        "max_ultimate_rows": lambda: maps.max_ultimate_rows(df),
        "longest_shortest_maps": lambda: maps.longest_shortest_maps(df, ordered=True),
        "team_map_play_counts": lambda: teams.team_map_play_counts(df, ordered=True),
        "cohort_matchups": lambda: cohorts.cohort_matchups(df, members, ordered=True),
        "cohort_avg_ultimates": lambda: cohorts.cohort_avg_ultimates(df, members, ordered=True),
        "cohort_head_to_head": lambda: cohorts.cohort_head_to_head(df, members, ordered=True),
    }
    return write_tables(spark, results, out)


def figure_data_report(spark: SparkSession, base: str, out: str) -> DataFrame:
    """From the raw uploads, write the data behind every chart."""
    parsed = normalize_missing(ingest_uploads(tables.upload_lines(spark, base)).drop("file_name", "line_no"))
    # The uploads are parsed once; everything else reads the written table.
    parsed.write.parquet(f"{out}/matches")
    matches = spark.read.parquet(f"{out}/matches")
    outcomes.with_won_flag(matches).write.parquet(f"{out}/with_won_flag")
    flagged = spark.read.parquet(f"{out}/with_won_flag")
    results = {
        "map_winners": lambda: outcomes.map_winners(matches),
        "team_phase_won_rate": lambda: outcomes.team_phase_won_rate(flagged).orderBy("team", "match_phase"),
        "team_map_win_matrix": lambda: outcomes.team_map_won_rates(matches).orderBy("team", "map"),
        "top_banned_heroes": lambda: heroes.top_banned_heroes(flagged),
        "hero_win_rate_stripped": lambda: heroes.hero_win_rate_stripped(flagged).orderBy(F.desc("win_rate")),
        "top_players_by_damage": lambda: players.top_players_by_metric(flagged, "damage"),
        "top_players_by_healing": lambda: players.top_players_by_metric(flagged, "healing"),
        "top_players_by_elim": lambda: players.top_players_by_metric(flagged, "elim"),
        "top_used_heroes": lambda: heroes.top_used_heroes(flagged),
    }
    return write_tables(spark, results, out)
