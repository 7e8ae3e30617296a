"""Patterns in drafts and hero changes: which picks follow from bans and picks, and in what order players switch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.expressions import is_win, map_key_present, pieces, py_strip
from matchlens.operators.outcomes import MAP_KEY
from matchlens.session import run_dir

BAN, PICK = "ban ", "pick "


def lineup_drafts(normalized: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (match_id, map_number, team), none NULL: ``items``, its picks and all bans of the map as marked catalog heroes."""
    lineups = (normalized.where(map_key_present()).groupBy(*MAP_KEY, "team")
               .agg(F.collect_set("starting_hero").alias("picks"), F.collect_set("hero_bans").alias("cells")))
    bans = lineups.groupBy(*MAP_KEY).agg(F.array_distinct(F.flatten(F.collect_list("cells"))).alias("cells"))
    known = catalog.agg(F.collect_set("hero")).scalar()

    def marked(mark: str, heroes: Column) -> Column:
        return F.transform(F.array_intersect(heroes, "known"), lambda hero: F.concat(F.lit(mark), hero))

    banned = F.flatten(F.transform("cells", lambda cell: F.transform(pieces(cell, ","), py_strip)))
    return (lineups.where("team is not null").drop("cells").join(bans, MAP_KEY).withColumn("known", known)
            .select(*MAP_KEY, "team", F.concat(marked(BAN, banned), marked(PICK, F.col("picks"))).alias("items")))


def frequent_sets(lineups: DataFrame, least: int) -> DataFrame:
    """All sets of ``items`` that occur together in ``least`` lineups or more, sorted, with their number (``freq``).

    Sets grow by one item at a time, in the order of the items. Each pass counts every extension of the last
    pass's frequent sets; tasks hand on one number per extension, so no lineup is shuffled.
    """
    spark = lineups.sparkSession
    alone = (lineups.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("freq"))
             .where(F.col("freq") >= least).orderBy("item").collect())
    names = [row["item"] for row in alone]
    found = [([row["item"]], row["freq"]) for row in alone]
    last = [(number,) for number in range(len(names))]
    while last:
        counted = (lineups.select("items").mapInArrow(_count_extensions(names, last), "grown int, item int, freq long")
                   .groupBy("grown", "item").agg(F.sum("freq").alias("freq")).where(F.col("freq") >= least).collect())
        last = [(*last[row["grown"]], row["item"]) for row in counted]
        found += [([names[i] for i in items], row["freq"]) for items, row in zip(last, counted, strict=True)]
    return spark.createDataFrame(found, "items array<string>, freq long")


def _count_extensions(names: list[str], sets: list[tuple[int, ...]], rows_at_once: int = 8192, sets_at_once: int = 1024):
    """A function for ``mapInArrow``: how many lineups hold each of ``sets`` together with each later item."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(names, pa.string())
        members = np.array(sets)
        totals = np.zeros((len(sets), len(names)), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                items = batch.column(0).slice(start, rows_at_once)
                at = pc.fill_null(pc.index_in(items.flatten(), known), -1).to_numpy(zero_copy_only=False)
                row = pc.list_parent_indices(items).to_numpy(zero_copy_only=False)
                held = np.zeros((len(items), len(names)), np.float32)
                held[row[at >= 0], at[at >= 0]] = 1
                for first in range(0, len(sets), sets_at_once):
                    some = members[first:first + sets_at_once]
                    together = held[:, some[:, 0]]
                    for k in range(1, some.shape[1]):
                        together = together * held[:, some[:, k]]
                    totals[first:first + len(some)] += (together.T @ held).astype(np.int64)
        grown, item = np.nonzero(totals * (np.arange(len(names)) > members[:, -1:]))
        yield pa.RecordBatch.from_arrays([pa.array(grown, pa.int32()), pa.array(item, pa.int32()), pa.array(totals[grown, item])],
                                         ["grown", "item", "freq"])
    return count


def draft_rules(normalized: DataFrame, catalog: DataFrame, least_percent: int = 1) -> DataFrame:
    """Rules "where these heroes are banned and those picked, this one is picked too", for drafts of any size.

    A rule counts if its heroes occur together in ``least_percent`` of all lineups or more (see
    :func:`frequent_sets`). ``confidence`` is the share of lineups with the condition that make the pick, ``lift`` that
    share over the pick's share in all lineups. Condition sets are joined by comma-space in binary order.
    """
    spark = normalized.sparkSession
    folder = run_dir(spark, "draft_rules")
    lineup_drafts(normalized, catalog).select("items").write.parquet(f"{folder}/lineups")
    lineups = spark.read.parquet(f"{folder}/lineups")
    total = lineups.count()
    least = -(-total * least_percent // 100)
    sets = frequent_sets(lineups, max(least, 1))
    picks = F.filter("items", lambda item: item.startswith(PICK))
    rules = (sets.where(F.size("items") > 1).select("items", F.col("freq").alias("lineups"), F.explode(picks).alias("pick"))
             .withColumn("given", F.array_remove("items", F.col("pick"))))
    conditions = sets.select(F.col("items").alias("given"), F.col("freq").alias("fulfilled"))
    alone = sets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("pick"), F.col("freq").alias("picking"))

    def names(mark: str) -> Column:
        return F.array_join(F.transform(F.filter("given", lambda item: item.startswith(mark)),
                                        lambda item: F.substring(item, len(mark) + 1, 1000)), ", ")

    confidence = F.col("lineups") / F.col("fulfilled")
    return rules.join(conditions, "given").join(alone, "pick").select(
        names(BAN).alias("banned"), names(PICK).alias("picked"), F.substring("pick", len(PICK) + 1, 1000).alias("next_pick"),
        "lineups", confidence.alias("confidence"), (confidence / (F.col("picking") / F.lit(total))).alias("lift"))


def switch_paths(normalized: DataFrame, catalog: DataFrame) -> DataFrame:
    """The distinct orders of catalog heroes on player rows (``path``), with their rows and winning rows."""
    known = catalog.agg(F.collect_set("hero")).scalar()
    named = F.filter(F.transform(F.concat(*(F.coalesce(pieces(c, ","), F.array().cast("array<string>"))
                                            for c in ("starting_hero", "switches"))), py_strip),
                     lambda hero: F.array_contains("known", hero))
    changes = F.filter("named", lambda hero, at: (at == 0) | (hero != F.get("named", at - 1)))
    cells = normalized.groupBy("starting_hero", "switches").agg(F.count("*").alias("n"), F.count_if(is_win()).alias("wins"))
    return (cells.withColumn("known", known).withColumn("named", named).groupBy(changes.alias("path"))
            .agg(F.sum("n").alias("n"), F.sum("wins").alias("wins")))


def hero_switch_paths(normalized: DataFrame, catalog: DataFrame, least_per_mille: int = 1) -> DataFrame:
    """Orders of two or more heroes that occur, with or without others in between, on enough player rows.

    Prefix-projected pattern mining: every frequent order is kept with what follows its first occurrence in
    each path, and grows by each hero found there. Growing orders are counted first and only frequent ones
    are kept, beside the path they came from, so paths never move. ``least_per_mille`` is the share of all rows needed.
    """
    spark = normalized.sparkSession
    folder = run_dir(spark, "hero_switch_paths")
    switch_paths(normalized, catalog).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    total = paths.agg(F.sum("n")).first()[0] or 0
    grown = paths.select(F.lit("").alias("pattern"), F.col("path").alias("rest"), "n", "wins")
    longer = F.concat_ws(", ", F.nullif("pattern", F.lit("")), "hero")
    after = F.expr("slice(rest, cast(array_position(rest, hero) as int) + 1, size(rest))")
    found = None
    length = 0
    while found is None or not grown.isEmpty():
        length += 1
        nexts = grown.select("pattern", "rest", "n", "wins", F.explode(F.array_distinct("rest")).alias("hero"))
        (nexts.groupBy("pattern", "hero").agg(F.sum("n").alias("player_rows"), F.sum("wins").alias("wins"))
         .where(F.col("player_rows") * 1000 >= total * least_per_mille)
         .select("pattern", "hero", longer.alias("hero_path"), "player_rows", "wins").write.parquet(f"{folder}/frequent_{length}"))
        frequent = spark.read.parquet(f"{folder}/frequent_{length}")
        (nexts.join(frequent.select("pattern", "hero", "hero_path"), ["pattern", "hero"])
         .select(F.col("hero_path").alias("pattern"), after.alias("rest"), "n", "wins")
         .where(F.size("rest") > 0).write.parquet(f"{folder}/grown_{length}"))
        grown = spark.read.parquet(f"{folder}/grown_{length}")
        found = frequent.where("false") if found is None else found.unionByName(frequent)
    return found.select("hero_path", "player_rows", (F.col("wins") / F.col("player_rows")).alias("win_rate"))
