"""Hero statistics: bans, picks, switches, win rates, compositions and catalog checks.

The list cells (``switches``, ``hero_bans``) are tokenised differently by
different analyses, on purpose: each analysis keeps the exact splitting,
trimming and dropping rules of the report it feeds, so look-alike
analyses are kept apart rather than merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.expressions import is_win, map_key_present, pieces, py_strip, sorted_join, win_share
from matchlens.operators._sql import NORMALIZED_MATCHES_SQL, WIN_SHARE_SQL, py_strip_sql
from matchlens.session import shuffle_partitions

# An input split of 128 MB has some ten million rows, whose appearances fill about 6 GB.
PARTS_PER_SPLIT = 16


def _empty() -> F.Column:
    return F.array().cast("array<string>")


def _explode_count(df: DataFrame, token: F.Column, name: str, count_name: str) -> DataFrame:
    return (df.select(F.explode(token).alias(name))
            .groupBy(name).agg(F.count(F.lit(1)).alias(count_name)))


# ---------------------------------------------------------------- bans


def hero_ban_frequency(df: DataFrame, catalog: DataFrame, ordered: bool = False) -> DataFrame:
    """Bans per catalog hero, each map's ban text counted once.

    Distinct (match_id, map_number, hero_bans) triples are split on the exact
    separator comma-space without trimming; tokens equal to a catalog hero
    are counted and every catalog hero appears, with 0 when never banned.
    The tokens are counted before meeting the catalog, so the join sees one
    row per distinct token.
    """
    maps = (df.where(F.col("hero_bans").isNotNull() & (F.col("hero_bans") != ""))
            .select("match_id", "map_number", "hero_bans").distinct())
    counts = _explode_count(maps, pieces("hero_bans", ", "), "hero", "ban_count")
    out = (catalog.select("hero").join(counts, "hero", "left")
           .select("hero", F.coalesce("ban_count", F.lit(0)).cast("long").alias("ban_count")))
    return out.orderBy(F.desc("ban_count"), "hero") if ordered else out


HERO_BAN_FREQUENCY_SQL = """
WITH m AS (SELECT DISTINCT match_id, map_number, hero_bans FROM player_maps
           WHERE hero_bans IS NOT NULL AND hero_bans <> ''),
t AS (SELECT unnest(string_split(hero_bans, ', ')) AS hero FROM m),
c AS (SELECT hero, COUNT(*) AS n FROM t GROUP BY hero)
SELECT h.hero, CAST(COALESCE(c.n, 0) AS BIGINT) AS ban_count
FROM hero_list h LEFT JOIN c ON h.hero = c.hero
"""


def top_banned_heroes(normalized: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most banned entries from each map's ban text, counted once.

    Input is the match table after missing-marker normalisation.  Bans are
    split on single commas and stripped like Python's str.strip(); every
    piece counts, empty ones and unknown names included.  Ties go to the
    name in ascending binary order.
    """
    maps = (normalized.select("match_id", "map_number", "hero_bans").distinct()
            .where(F.col("hero_bans").isNotNull()))
    counts = _explode_count(
        maps, F.transform(pieces("hero_bans", ","), py_strip), "hero", "ban_count")
    return counts.orderBy(F.desc("ban_count"), F.asc("hero")).limit(n)


TOP_BANNED_HEROES_SQL = f"""
WITH n AS ({NORMALIZED_MATCHES_SQL}),
m AS (SELECT DISTINCT match_id, map_number, hero_bans FROM n WHERE hero_bans IS NOT NULL),
t AS (SELECT {py_strip_sql("unnest(string_split(hero_bans, ','))")} AS hero FROM m)
SELECT hero, COUNT(*) AS ban_count FROM t GROUP BY hero
ORDER BY ban_count DESC, hero LIMIT 20
"""


def _map_facts(rows: DataFrame, *keys: str) -> DataFrame:
    """Per map one row ('map', ''), one ('pick', hero) per starting hero and one ('ban', hero) per banned hero.

    The map's distinct cells are gathered before bans are split, so player rows meet one shuffle
    after map-side aggregation and each ban cell is split once per map.
    """
    def facts(kind: str, heroes: F.Column) -> F.Column:
        return F.transform(heroes, lambda h: F.struct(F.lit(kind).alias("kind"), h.alias("hero")))

    bans = F.flatten(F.transform("bans", lambda cell: F.transform(pieces(cell, ","), lambda b: F.trim(b))))
    return (rows.groupBy(*keys).agg(F.collect_set("starting_hero").alias("picks"), F.collect_set("hero_bans").alias("bans"))
            .select(*keys, F.explode(F.concat(facts("map", F.array(F.lit(""))), facts("pick", F.col("picks")),
                                              facts("ban", F.array_distinct(bans)))).alias("f"))
            .select(*keys, "f.kind", "f.hero"))


def hero_pick_ban_rates(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog hero, the share of maps where it started and where it was banned.

    Maps are distinct (match_id, map_number) pairs with neither field NULL.
    Bans are split on single commas with spaces trimmed.  One scan gives the
    facts of each map; they are counted per hero, and the total number of
    maps is a scalar subquery over the same scan.
    """
    per_map = _map_facts(df.where(map_key_present()), "match_id", "map_number")
    counts = per_map.groupBy("kind", "hero").agg(F.count(F.lit(1)).alias("n"))
    # The number of maps comes from the same deduplicated facts (one 'map'
    # fact per map).  Both uses read `counts` through conditional aggregates
    # rather than filters, so their plans stay identical and Spark computes
    # the shared shuffle once and reuses it.
    total = counts.agg(F.sum(F.when(F.col("kind") == "map", F.col("n")))).scalar()
    per_hero = counts.groupBy("hero").agg(
        F.sum(F.when(F.col("kind") == "pick", F.col("n"))).alias("picked_maps"),
        F.sum(F.when(F.col("kind") == "ban", F.col("n"))).alias("banned_maps"))
    joined = (catalog.select("hero", "role").join(per_hero, "hero", "left")
              .select("hero", "role",
                      F.coalesce("picked_maps", F.lit(0)).cast("long").alias("picked_maps"),
                      F.coalesce("banned_maps", F.lit(0)).cast("long").alias("banned_maps"),
                      F.nullif(F.coalesce(total, F.lit(0)), F.lit(0)).alias("_maps")))
    return joined.select(
        "hero", "role", "picked_maps", "banned_maps",
        (F.col("picked_maps") / F.col("_maps")).alias("pick_rate"),
        (F.col("banned_maps") / F.col("_maps")).alias("ban_rate"))


HERO_PICK_BAN_RATES_SQL = """
WITH k AS (SELECT * FROM player_maps WHERE match_id IS NOT NULL AND map_number IS NOT NULL),
maps AS (SELECT COUNT(*) AS total FROM (SELECT DISTINCT match_id, map_number FROM k)),
p AS (SELECT starting_hero AS hero, COUNT(*) AS n
      FROM (SELECT DISTINCT match_id, map_number, starting_hero FROM k) GROUP BY 1),
b AS (SELECT hero, COUNT(*) AS n FROM (
        SELECT DISTINCT match_id, map_number, trim(unnest(string_split(hero_bans, ',')), ' ') AS hero
        FROM k WHERE hero_bans IS NOT NULL) GROUP BY 1)
SELECT h.hero, h.role, CAST(COALESCE(p.n, 0) AS BIGINT) AS picked_maps,
       CAST(COALESCE(b.n, 0) AS BIGINT) AS banned_maps,
       CAST(COALESCE(p.n, 0) AS DOUBLE) / NULLIF(maps.total, 0) AS pick_rate,
       CAST(COALESCE(b.n, 0) AS DOUBLE) / NULLIF(maps.total, 0) AS ban_rate
FROM hero_list h CROSS JOIN maps LEFT JOIN p ON p.hero = h.hero LEFT JOIN b ON b.hero = h.hero
"""


def hero_phase_pick_ban_rates(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog hero and match phase: maps started on and maps banned, as shares of the phase's maps.

    Maps are distinct (match_id, map_number, match_phase) with all three set;
    phases are compared exactly.  Bans are split on single commas and
    trimmed, as in :func:`hero_pick_ban_rates`.  Only (hero, phase) pairs
    with at least one pick or ban are listed.  The per-phase map counts are
    a small per-phase aggregate joined on the phase.
    """
    per_map = _map_facts(df.where(map_key_present() & F.col("match_phase").isNotNull()),
                         "match_id", "map_number", "match_phase")
    counts = per_map.groupBy("match_phase", "hero").agg(
        F.count_if(F.col("kind") == "map").alias("maps"),
        F.count_if(F.col("kind") == "pick").alias("picked_maps"),
        F.count_if(F.col("kind") == "ban").alias("banned_maps"))
    totals = counts.groupBy("match_phase").agg(F.sum("maps").alias("phase_maps"))
    heroes_only = counts.join(catalog.select("hero", "role"), "hero")
    return (heroes_only.join(totals, "match_phase")
            .select("hero", "role", "match_phase", "picked_maps", "banned_maps",
                    (F.col("picked_maps") / F.col("phase_maps")).alias("pick_rate"),
                    (F.col("banned_maps") / F.col("phase_maps")).alias("ban_rate")))


HERO_PHASE_PICK_BAN_RATES_SQL = """
WITH k AS (SELECT * FROM player_maps
           WHERE match_id IS NOT NULL AND map_number IS NOT NULL AND match_phase IS NOT NULL),
m AS (SELECT match_phase, COUNT(*) AS phase_maps
      FROM (SELECT DISTINCT match_id, map_number, match_phase FROM k) GROUP BY 1),
p AS (SELECT match_phase, starting_hero AS hero, COUNT(*) AS n
      FROM (SELECT DISTINCT match_id, map_number, match_phase, starting_hero FROM k) GROUP BY 1, 2),
b AS (SELECT match_phase, hero, COUNT(*) AS n FROM (
        SELECT DISTINCT match_id, map_number, match_phase,
               trim(unnest(string_split(hero_bans, ',')), ' ') AS hero
        FROM k WHERE hero_bans IS NOT NULL) GROUP BY 1, 2),
pb AS (SELECT COALESCE(p.match_phase, b.match_phase) AS match_phase, COALESCE(p.hero, b.hero) AS hero,
              COALESCE(p.n, 0) AS picked, COALESCE(b.n, 0) AS banned
       FROM p FULL JOIN b ON p.match_phase = b.match_phase AND p.hero = b.hero)
SELECT h.hero, h.role, pb.match_phase, CAST(pb.picked AS BIGINT) AS picked_maps,
       CAST(pb.banned AS BIGINT) AS banned_maps,
       CAST(pb.picked AS DOUBLE) / m.phase_maps AS pick_rate,
       CAST(pb.banned AS DOUBLE) / m.phase_maps AS ban_rate
FROM pb JOIN hero_list h ON h.hero = pb.hero JOIN m ON m.match_phase = pb.match_phase
"""


# ---------------------------------------------------------------- switches and usage


def hero_switch_frequency(df: DataFrame, ordered: bool = False) -> DataFrame:
    """Every piece of ``switches`` split on comma-space, counted without trimming.

    Placeholders such as 'None', empty tails and pieces still holding a bare
    comma are counted; an empty cell gives nothing.  Starting heroes are not
    counted.
    """
    rows = df.where(F.col("switches").isNotNull() & (F.col("switches") != ""))
    out = _explode_count(rows, pieces("switches", ", "), "hero_switched_to", "times_used")
    return out.orderBy(F.desc("times_used")) if ordered else out


HERO_SWITCH_FREQUENCY_SQL = """
SELECT hero_switched_to, COUNT(*) AS times_used FROM (
  SELECT unnest(string_split(switches, ', ')) AS hero_switched_to
  FROM player_maps WHERE switches IS NOT NULL AND switches <> '')
GROUP BY hero_switched_to
"""


def stripped_hero_pieces(start_default: str | None) -> F.Column:
    """Start and switches as one comma-joined text, split, stripped, cleaned."""
    start = F.coalesce("starting_hero", F.lit("" if start_default is None else start_default))
    text = F.concat(start, F.lit(","), F.coalesce("switches", F.lit("")))
    stripped = F.transform(pieces(text, ","), py_strip)
    return F.filter(stripped, lambda h: (h != "") & (h != "None"))


def top_used_heroes(normalized: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` heroes on the most player rows, starts and switches counted once per row.

    Input is the match table after missing-marker normalisation.  Per row the
    start ('' when NULL) and switches are joined with a comma, split on
    single commas, stripped, cleaned of '' and 'None' and deduplicated.
    """
    heroes = F.array_distinct(stripped_hero_pieces(""))
    counts = _explode_count(normalized, heroes, "hero", "switch_count")
    return counts.orderBy(F.desc("switch_count"), F.asc("hero")).limit(n)


TOP_USED_HEROES_SQL = f"""
WITH n AS ({NORMALIZED_MATCHES_SQL}),
r AS (SELECT row_number() OVER () AS rid,
             COALESCE(starting_hero, '') || ',' || COALESCE(switches, '') AS txt FROM n),
t AS (SELECT DISTINCT rid, {py_strip_sql("unnest(string_split(txt, ','))")} AS hero FROM r)
SELECT hero, COUNT(*) AS switch_count FROM t WHERE hero <> '' AND hero <> 'None'
GROUP BY hero ORDER BY switch_count DESC, hero LIMIT 20
"""


# ---------------------------------------------------------------- win rates


def _by_player_map(df: DataFrame) -> DataFrame:
    """What heroes' appearances need of the rows, with a player's rows on a map in one partition.

    Nearly all appearances are distinct, so combining them before the shuffle would only hold
    those of a whole input split in memory. A task holds all appearances of its partition, so
    there are at least ``PARTS_PER_SPLIT`` partitions for each input split: a task's memory then
    does not grow with the table.
    """
    key = ["match_id", "map_number", "player"]
    rows = df.select(*key, "result", "starting_hero", "switches")
    return rows.repartition(max(shuffle_partitions(df.sparkSession), PARTS_PER_SPLIT * rows.rdd.getNumPartitions()), *key)


def hero_win_rate(df: DataFrame, more_than: int = 10, ordered: bool = False) -> DataFrame:
    """Win rate per hero over starting and switched-to heroes, tokens untrimmed.

    Tokens are the start plus the pieces of ``switches`` split on single
    commas; a token is dropped when NULL or when, trimmed of spaces, it is ''
    or 'None', but kept tokens keep their spaces ('A, B' gives 'A' and ' B').
    Distinct (match_id, map_number, player, hero, result) tuples are counted.
    """
    tokens = F.concat(F.array("starting_hero"), F.coalesce(pieces("switches", ","), _empty()))
    appearances = (_by_player_map(df).select("match_id", "map_number", "player", "result",
                             F.explode(tokens).alias("hero"))
                   .where(F.col("hero").isNotNull() & ~F.trim("hero").isin("", "None"))
                   .distinct())
    out = (appearances.groupBy("hero")
           .agg(win_share().alias("win_rate"), F.count(F.lit(1)).alias("total_matches"))
           .where(F.col("total_matches") > more_than))
    return out.orderBy(F.desc("win_rate")) if ordered else out


HERO_WIN_RATE_SQL = f"""
WITH t AS (
  SELECT match_id, map_number, player, result,
         unnest(list_concat([starting_hero], COALESCE(string_split(switches, ','), []))) AS hero
  FROM player_maps),
d AS (SELECT DISTINCT match_id, map_number, player, hero, result FROM t
      WHERE hero IS NOT NULL AND trim(hero, ' ') NOT IN ('', 'None'))
SELECT hero, {WIN_SHARE_SQL} AS win_rate, COUNT(*) AS total_matches
FROM d GROUP BY hero HAVING COUNT(*) > 10
"""


def hero_win_rate_stripped(normalized: DataFrame, more_than: int = 10,
                           null_start: str | None = "nan") -> DataFrame:
    """Win rate per stripped hero name, as the chart data computes it.

    Input is the match table after missing-marker normalisation.  A NULL
    start becomes the text ``null_start`` ('nan', as a text cast of a
    missing value gives); pass None to drop it instead.  The rate divides by
    all tuples, while ``total_matches`` counts only tuples with a result.
    """
    heroes = stripped_hero_pieces(null_start)
    tuples = (_by_player_map(normalized).select("match_id", "map_number", "player", "result",
                                                F.explode(heroes).alias("all_heroes"))
              .distinct())
    return (tuples.groupBy("all_heroes")
            .agg(win_share().alias("win_rate"), F.count("result").alias("total_matches"))
            .where(F.col("total_matches") > more_than))


HERO_WIN_RATE_STRIPPED_SQL = f"""
WITH n AS ({NORMALIZED_MATCHES_SQL}),
t AS (SELECT match_id, map_number, player, result,
             {py_strip_sql("unnest(string_split(COALESCE(starting_hero, 'nan') || ',' || COALESCE(switches, ''), ','))")} AS all_heroes
      FROM n),
d AS (SELECT DISTINCT match_id, map_number, player, all_heroes, result FROM t
      WHERE all_heroes <> '' AND all_heroes <> 'None')
SELECT all_heroes, {WIN_SHARE_SQL} AS win_rate, COUNT(result) AS total_matches
FROM d GROUP BY all_heroes HAVING COUNT(result) > 10
"""


def hero_map_type_win_rate(df: DataFrame) -> DataFrame:
    """Row win rate of each starting hero on each map type."""
    started = df.where(F.col("starting_hero").isNotNull() & (F.col("starting_hero") != "None"))
    return started.groupBy("starting_hero", "map_type").agg(
        F.count(F.lit(1)).alias("rows"), win_share().alias("win_rate"))


HERO_MAP_TYPE_WIN_RATE_SQL = f"""
SELECT starting_hero, map_type, COUNT(*) AS rows, {WIN_SHARE_SQL} AS win_rate
FROM player_maps WHERE starting_hero IS NOT NULL AND starting_hero <> 'None'
GROUP BY starting_hero, map_type
"""


# ---------------------------------------------------------------- players and heroes


def player_versatility(df: DataFrame, ordered: bool = False) -> DataFrame:
    """Distinct heroes per (player, role) from starts and switches.

    The start is taken as is and each switch piece (single commas) is trimmed
    of spaces; NULL, '' and 'None' are dropped.  One scan explodes both
    sources, in place of a union of two scans.
    """
    candidates = F.concat(
        F.array("starting_hero"),
        F.transform(F.coalesce(pieces("switches", ","), _empty()), lambda s: F.trim(s)))
    heroes = (df.select("player", "role", F.explode(candidates).alias("hero"))
              .where(F.col("hero").isNotNull() & ~F.col("hero").isin("", "None")))
    out = heroes.groupBy("player", "role").agg(F.count_distinct("hero").alias("unique_heroes"))
    return out.orderBy(F.desc("unique_heroes")) if ordered else out


PLAYER_VERSATILITY_SQL = """
WITH c AS (
  SELECT player, role, starting_hero AS hero FROM player_maps
  UNION ALL
  SELECT player, role, trim(unnest(string_split(switches, ',')), ' ') AS hero
  FROM player_maps WHERE switches IS NOT NULL)
SELECT player, role, COUNT(DISTINCT hero) AS unique_heroes FROM c
WHERE hero IS NOT NULL AND hero NOT IN ('', 'None')
GROUP BY player, role
"""


def heroes_never_picked(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog heroes no row started on or switched to.

    Each row with a start contributes the pieces of 'start, switches' split
    on comma-space (a row without a start contributes nothing).  The played
    pieces are reduced to a distinct set before the anti join.
    """
    text = F.when(F.col("switches").isNull(), F.col("starting_hero")).otherwise(
        F.concat(F.col("starting_hero"), F.lit(", "), F.col("switches")))
    played = (df.where(F.col("starting_hero").isNotNull())
              .select(F.explode(pieces(text, ", ")).alias("hero")).distinct())
    return catalog.select("hero").join(played, "hero", "left_anti")


HEROES_NEVER_PICKED_SQL = """
WITH p AS (SELECT DISTINCT unnest(string_split(
             starting_hero || COALESCE(', ' || switches, ''), ', ')) AS hero
           FROM player_maps WHERE starting_hero IS NOT NULL)
SELECT hero FROM hero_list WHERE hero NOT IN (SELECT hero FROM p WHERE hero IS NOT NULL)
"""


def starting_compositions(df: DataFrame, ordered: bool = False) -> DataFrame:
    """How often each set of starting heroes is fielded by a team on a map.

    Per (match_id, map_number, team) the distinct starts (not NULL or
    'None') are sorted in binary order and joined with comma-space; rounds of
    one map are pooled.
    """
    comps = (df.where(F.col("starting_hero").isNotNull() & (F.col("starting_hero") != "None"))
             .groupBy("match_id", "map_number", "team")
             .agg(sorted_join(F.collect_set("starting_hero"), ", ").alias("team_comp")))
    out = comps.groupBy("team_comp").agg(F.count(F.lit(1)).alias("usage_count"))
    return out.orderBy(F.desc("usage_count")) if ordered else out


STARTING_COMPOSITIONS_SQL = """
WITH c AS (
  SELECT match_id, map_number, team,
         array_to_string(list_sort(list_distinct(list(starting_hero))), ', ') AS team_comp
  FROM player_maps WHERE starting_hero IS NOT NULL AND starting_hero <> 'None'
  GROUP BY match_id, map_number, team)
SELECT team_comp, COUNT(*) AS usage_count FROM c GROUP BY team_comp
"""


def hero_pair_synergy(df: DataFrame, min_lineups: int = 20) -> DataFrame:
    """How often two heroes start together for one team on one map, and how often that lineup wins.

    A lineup is one (match_id, map_number, team) with its distinct starts; it
    is won when any of its rows is a win.  Pairs are formed from each
    lineup's small sorted hero set, never by joining rows to rows.
    """
    lineups = (df.where(F.col("match_id").isNotNull() & F.col("map_number").isNotNull()
                        & F.col("team").isNotNull() & F.col("starting_hero").isNotNull()
                        & (F.col("starting_hero") != "None"))
               .groupBy("match_id", "map_number", "team")
               .agg(F.array_sort(F.collect_set("starting_hero")).alias("heroes"),
                    F.max(F.coalesce(is_win(), F.lit(False))).alias("won")))
    heroes = F.col("heroes")
    pairs = F.flatten(F.transform(heroes, lambda a, i: F.transform(
        F.filter(heroes, lambda b, j: j > i), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return (lineups.select(F.explode(pairs).alias("p"), "won")
            .groupBy(F.col("p.a").alias("hero_a"), F.col("p.b").alias("hero_b"))
            .agg(F.count(F.lit(1)).alias("lineups"), F.count_if("won").alias("won_lineups"))
            .where(F.col("lineups") >= min_lineups)
            .withColumn("win_rate", F.col("won_lineups") / F.col("lineups")))


HERO_PAIR_SYNERGY_SQL = """
WITH r AS (SELECT * FROM player_maps WHERE match_id IS NOT NULL AND map_number IS NOT NULL
           AND team IS NOT NULL AND starting_hero IS NOT NULL AND starting_hero <> 'None'),
l AS (SELECT match_id, map_number, team, bool_or(COALESCE(result = 'Win', false)) AS won
      FROM r GROUP BY 1, 2, 3),
h AS (SELECT DISTINCT match_id, map_number, team, starting_hero AS hero FROM r)
SELECT a.hero AS hero_a, b.hero AS hero_b, COUNT(*) AS lineups,
       COUNT(*) FILTER (WHERE l.won) AS won_lineups,
       CAST(COUNT(*) FILTER (WHERE l.won) AS DOUBLE) / COUNT(*) AS win_rate
FROM h a JOIN h b ON a.match_id = b.match_id AND a.map_number = b.map_number
  AND a.team = b.team AND a.hero < b.hero
JOIN l ON l.match_id = a.match_id AND l.map_number = a.map_number AND l.team = a.team
GROUP BY 1, 2 HAVING COUNT(*) >= 20
"""


# ---------------------------------------------------------------- catalog checks

# The catalog's role spellings; recorded roles are matched to them ignoring case.
CATALOG_ROLES = ["Tank", "DPS", "Support"]


def hero_role_inference(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each started hero's most common recorded role, compared with the catalog.

    Roles are matched ignoring letter case and reported in the catalog's
    spelling; other role values are ignored.  Ties go to the role first in
    binary order.  Counting happens per (hero, role) before the small
    per-hero choice and the catalog lookup.
    """
    role = F.lower("role")
    canonical = F.coalesce(*[F.when(role == r.lower(), F.lit(r)) for r in CATALOG_ROLES])
    counts = (df.where(F.col("starting_hero").isNotNull() & (F.col("starting_hero") != "None"))
              .select("starting_hero", canonical.alias("role"))
              .where(F.col("role").isNotNull())
              .groupBy("starting_hero", "role").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("starting_hero").agg(
        F.min_by("role", F.struct(-F.col("n"), F.col("role"))).alias("inferred_role"),
        (F.max("n") / F.sum("n")).alias("share"))
    cat = catalog.select(F.col("hero").alias("starting_hero"), F.col("role").alias("catalog_role"))
    return best.join(cat, "starting_hero", "left").select(
        "starting_hero", "inferred_role", "share", "catalog_role")


HERO_ROLE_INFERENCE_SQL = """
WITH r AS (
  SELECT starting_hero, CASE lower(role) WHEN 'tank' THEN 'Tank' WHEN 'dps' THEN 'DPS'
                        WHEN 'support' THEN 'Support' END AS role
  FROM player_maps WHERE starting_hero IS NOT NULL AND starting_hero <> 'None' AND role IS NOT NULL),
c AS (SELECT starting_hero, role, COUNT(*) AS n FROM r WHERE role IS NOT NULL GROUP BY 1, 2),
b AS (SELECT starting_hero, arg_min(role, (-n, role)) AS inferred_role,
             CAST(MAX(n) AS DOUBLE) / SUM(n) AS share FROM c GROUP BY 1)
SELECT b.starting_hero, b.inferred_role, b.share, h.role AS catalog_role
FROM b LEFT JOIN hero_list h ON h.hero = b.starting_hero
"""


def unknown_hero_tokens(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hero names in starts, switches and bans that the catalog does not know.

    Pieces: the start whole, and switches and bans split on single commas;
    each is trimmed of spaces and dropped when '' or 'None'.  Pieces are
    counted per (source, token) first, so the anti join against the catalog
    runs on distinct tokens only.
    """
    def tagged(source: str, arr: F.Column) -> F.Column:
        return F.transform(F.coalesce(arr, _empty()),
                           lambda t: F.struct(F.lit(source).alias("source"), F.trim(t).alias("token")))

    facts = F.concat(
        tagged("starting_hero", F.when(F.col("starting_hero").isNotNull(), F.array("starting_hero"))),
        tagged("switches", pieces("switches", ",")),
        tagged("hero_bans", pieces("hero_bans", ",")))
    counts = (df.select(F.explode(facts).alias("f")).select("f.source", "f.token")
              .where(~F.col("token").isin("", "None"))
              .groupBy("source", "token").agg(F.count(F.lit(1)).alias("occurrences")))
    known = catalog.select(F.col("hero").alias("token"))
    return counts.join(known, "token", "left_anti").select("source", "token", "occurrences")


UNKNOWN_HERO_TOKENS_SQL = """
WITH p AS (
  SELECT 'starting_hero' AS source, trim(starting_hero, ' ') AS token FROM player_maps
  WHERE starting_hero IS NOT NULL
  UNION ALL
  SELECT 'switches', trim(unnest(string_split(switches, ',')), ' ') FROM player_maps
  WHERE switches IS NOT NULL
  UNION ALL
  SELECT 'hero_bans', trim(unnest(string_split(hero_bans, ',')), ' ') FROM player_maps
  WHERE hero_bans IS NOT NULL)
SELECT source, token, COUNT(*) AS occurrences FROM p
WHERE token NOT IN ('', 'None') AND token NOT IN (SELECT hero FROM hero_list)
GROUP BY source, token
"""


def role_hero_mismatch(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose starting hero belongs to another role in the catalog than the one recorded.

    Rows are counted per (player, role, starting_hero) before the catalog
    lookup; roles are compared ignoring letter case.
    """
    counts = (df.where(F.col("starting_hero").isNotNull() & F.col("role").isNotNull())
              .groupBy("player", "role", "starting_hero").agg(F.count(F.lit(1)).alias("rows")))
    cat = catalog.select(F.col("hero").alias("starting_hero"), F.col("role").alias("catalog_role"))
    return (counts.join(cat, "starting_hero")
            .where(F.lower("role") != F.lower("catalog_role"))
            .select("player", "role", "starting_hero", "catalog_role", "rows"))


ROLE_HERO_MISMATCH_SQL = """
SELECT p.player, p.role, p.starting_hero, h.role AS catalog_role, COUNT(*) AS rows
FROM player_maps p JOIN hero_list h ON h.hero = p.starting_hero
WHERE p.role IS NOT NULL AND lower(p.role) <> lower(h.role)
GROUP BY p.player, p.role, p.starting_hero, h.role
"""
