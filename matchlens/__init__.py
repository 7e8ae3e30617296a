"""matchlens: Spark analytics for hand-entered esports scoreboards.

The library reads one flat table of per-player map records (one row per player
per map, or per round on maps played in rounds) and computes team, hero, player
and map statistics from it as lazy Spark DataFrames.  Every analysis is a plain
function from DataFrames to a DataFrame built from Spark's own expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles.  Raw CSV uploads are parsed, validated and deduplicated on Spark as
batch jobs or as restartable Structured Streaming jobs.
"""

__version__ = "0.1.0"
