"""Schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# The match table: one row per player per map (or per round).  Every column is
# nullable and no key is declared.
MATCH_COLUMNS = [
    ("match_id", T.StringType()),
    ("team", T.StringType()),
    ("opp_team", T.StringType()),
    ("match_phase", T.StringType()),
    ("map", T.StringType()),
    ("map_type", T.StringType()),
    ("round", T.StringType()),
    ("map_duration", T.IntegerType()),
    ("player", T.StringType()),
    ("role", T.StringType()),
    ("starting_hero", T.StringType()),
    ("switches", T.StringType()),
    ("ultimates_used", T.IntegerType()),
    ("hero_bans", T.StringType()),
    ("result", T.StringType()),
    ("map_number", T.IntegerType()),
    ("region", T.StringType()),
    ("damage", T.IntegerType()),
    ("healing", T.IntegerType()),
    ("mit", T.IntegerType()),
    ("elim", T.IntegerType()),
    ("assists", T.IntegerType()),
    ("deaths", T.IntegerType()),
    ("has_sb", T.BooleanType()),
]

MATCH_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MATCH_COLUMNS])
MATCH_COLUMN_NAMES = [n for n, _ in MATCH_COLUMNS]
STRING_COLUMNS = [n for n, t in MATCH_COLUMNS if isinstance(t, T.StringType)]
INTEGER_COLUMNS = [n for n, t in MATCH_COLUMNS if isinstance(t, T.IntegerType)]

# Raw upload lines, one row per text line of an uploaded CSV file.
UPLOAD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
])

HERO_SCHEMA = T.StructType([
    T.StructField("hero", T.StringType(), True),
    T.StructField("role", T.StringType(), True),
])

MAP_POOL_SCHEMA = T.StructType([
    T.StructField("map", T.StringType(), True),
    T.StructField("map_type", T.StringType(), True),
])

COHORT_SCHEMA = T.StructType([
    T.StructField("cohort", T.StringType(), True),
    T.StructField("team", T.StringType(), True),
])

TABLE_SCHEMAS = {
    "player_maps": MATCH_SCHEMA,
    "scoreboard_csv": UPLOAD_SCHEMA,
    "hero_list": HERO_SCHEMA,
    "map_pool": MAP_POOL_SCHEMA,
    "cohort_teams": COHORT_SCHEMA,
}
