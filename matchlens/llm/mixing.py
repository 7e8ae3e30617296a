"""Sampling of documents so that the mix of tokens meets target shares in several respects at once.

Documents fall into cells, such as source, language and topic. Iterative proportional
fitting scales the cells' token counts to each respect's targets in turn until all
agree, within a budget of tokens and without asking more of a cell than it has. A cell's
factor then gives its documents' chance to be sampled. All steps are DataFrame
operations; only the cells, not the documents, go through the rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.staging import staged

#: Rounds between two looks at the error, which cost a job each.
ROUNDS_AT_ONCE = 4
MOST_ROUNDS = 60
TOLERANCE = 1e-4


def tempered(cells: DataFrame, column: str, exponent: float) -> DataFrame:
    """Targets between the present shares (exponent 1) and equal ones (0): ``value`` and ``target``."""
    return cells.groupBy(F.col(column).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("target"))


def count_cells(docs: DataFrame, respects: list[str], tokens: Column) -> DataFrame:
    return docs.groupBy(*respects).agg(F.sum(tokens).cast("double").alias("tokens"))


def _within_reach(cells: DataFrame, respect: str, wanted: DataFrame, budget: float) -> DataFrame:
    """Splits ``budget`` in proportion to the targets; what a value lacks tokens for goes to the others.

    Each value gets the smaller of its tokens and ``level`` times its target. From the value with the most tokens
    for its target downwards, ``level`` is the highest that any run of values needs for what the rest leaves.
    """
    held = cells.groupBy(F.col(respect).alias("_of")).agg(F.sum("tokens").alias("_held"))
    everything = Window.partitionBy(F.lit(0))
    downwards = everything.orderBy(F.desc(F.col("_held") / F.col("target")), "value").rowsBetween(Window.unboundedPreceding, 0)
    left = F.lit(budget) - F.sum("_held").over(everything) + F.sum("_held").over(downwards)
    return (wanted.where("target > 0").join(held, F.col("value").eqNullSafe(F.col("_of")))
            .withColumn("_level", left / F.sum("target").over(downwards))
            .select("value", F.least("_held", F.max("_level").over(everything) * F.col("target")).alias(f"_{respect}")))


def rake(cells: DataFrame, targets: dict[str, DataFrame], share: float) -> DataFrame:
    """Adds ``weight`` to ``cells``: ``share`` of all tokens, with each respect's totals in proportion to its targets.

    ``cells`` has ``tokens`` and one column per respect; ``targets`` maps each respect to a frame of
    ``value`` and ``target``. NULL is a value like others. No cell's weight exceeds its tokens: a value too small for
    its target is taken whole, and the others share the rest in proportion. Values without a target get none of the
    weight; cells without tokens keep a weight of 0. If the targets contradict each other given the cells that
    exist, they are approached in ``MOST_ROUNDS`` rounds.
    """
    spark = cells.sparkSession
    budget = share * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    goals = {respect: _within_reach(cells, respect, wanted, budget) for respect, wanted in targets.items()}
    for respect, goal in goals.items():
        cells = cells.join(goal, F.col(respect).eqNullSafe(F.col("value")), "left").drop("value").fillna(0.0, [f"_{respect}"])
    fitted = staged(spark, cells.withColumn("weight", F.col("tokens")), "mixing-cells")
    totals = {respect: F.sum("weight").over(Window.partitionBy(respect)) for respect in targets}
    error = F.array_max(F.array(*(F.abs(total - F.col(f"_{respect}")) for respect, total in totals.items())))
    for _ in range(MOST_ROUNDS // ROUNDS_AT_ONCE):
        for _ in range(ROUNDS_AT_ONCE):
            for respect, total in totals.items():
                scaled = F.least("tokens", F.col("weight") * F.col(f"_{respect}") / total)
                fitted = fitted.withColumn("weight", F.when(total > 0, scaled).otherwise(0.0))
        fitted = staged(spark, fitted, "mixing-cells")
        if (fitted.select(error.alias("error")).agg(F.max("error")).first()[0] or 0.0) <= TOLERANCE * budget:
            break
    return fitted.drop(*(f"_{respect}" for respect in targets))


def sample_to_targets(docs: DataFrame, tokens: Column, exponents: dict[str, float], seed: int = 1, share: float = 0.5) -> DataFrame:
    """Adds ``probability`` and ``sampled`` to ``docs`` so that the sampled tokens meet tempered targets.

    ``docs`` needs ``doc_id`` and the columns named in ``exponents``, which gives each respect's exponent for
    ``tempered``; other columns pass through, but those called ``probability`` or ``sampled`` are replaced. About ``share`` of
    all tokens is sampled, however small single cells are. Cells too small for their targets are kept whole, and
    no document is repeated.
    A document's chance is drawn from a hash of its doc_id: the sample is the same in
    every run, and repeated rows are kept or left together. Documents without tokens
    have their cell's probability. An empty table gives an empty result.
    """
    respects = list(exponents)
    cells = staged(docs.sparkSession, count_cells(docs, respects, tokens), "mixing-cells")
    raked = rake(cells, {r: tempered(cells, r, e) for r, e in exponents.items()}, share)
    factor = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens"))
    chances = raked.select(*(F.col(r).alias(f"of_{r}") for r in respects), F.coalesce(factor, F.lit(1.0)).alias("probability"))
    # The caller's columns travel in one struct, so none can clash with those added here.
    others = [c for c in docs.columns if c not in ("probability", "sampled")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"))
    same = reduce(Column.__and__, (F.col(f"row.{r}").eqNullSafe(F.col(f"of_{r}")) for r in respects))
    drawn = F.shiftrightunsigned(F.xxhash64("row.doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (rows.join(chances, same, "left").withColumn("sampled", drawn < F.col("probability"))
            .select("row.*", "probability", "sampled"))


def _occurrences(text: Column, part: str) -> Column:
    """How often ``part`` occurs: plain replacement costs far less than a regular expression."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part)))) / F.lit(len(part))


def count_words(text: Column) -> Column:
    """Words of a text, as white space separates them; 0 if it is NULL or has none.

    Each white space becomes a pair of marks, and pairs that touch become one. Plain replacement does that exactly
    and costs far less than a regular expression.
    """
    opens, closes = "\x01", "\x02"
    for mark in (opens, closes):
        text = F.replace(text, F.lit(mark), F.lit("x"))
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    gaps = F.replace(F.replace(F.trim(text), F.lit(" "), F.lit(opens + closes)), F.lit(closes + opens), F.lit(""))
    return F.when(F.octet_length(F.trim(text)) > 0, _occurrences(gaps, opens + closes) + 1).otherwise(0).cast("long")


def document_kind(text: Column) -> Column:
    """A coarse topic told from the form of a text: ``legal``, ``table``, ``symbols``, ``capitals`` or ``prose``."""
    lower = F.lower(text)
    cells, words = _occurrences(text, " | "), _occurrences(text, " ")
    marks = reduce(Column.__add__, (_occurrences(text, 3 * c) for c in "#$%&*"))
    return (F.when(lower.contains("license") | lower.contains("licence") | lower.contains("copyright"), "legal")
            .when(4 * cells > words, "table").when(2 * marks > words, "symbols")
            .when((F.upper(text) == text) & (lower != text), "capitals").otherwise("prose"))
