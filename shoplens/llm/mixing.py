"""Mix documents to target shares of several properties at once.

Token counts are gathered per cell (a combination of source, language and topic).  Iterative
proportional fitting rakes the cells' tokens to the target shares of each property in turn, until
nothing moves any more.
Documents are then drawn by probabilities that give each cell its tokens.  Everything is
DataFrame work; no cell or document leaves Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens.llm.storage import stored

PROPERTIES = ("source", "lang", "topic")

# Topics by telling words, the first that fits; all other texts are "general".
TOPICS = {
    "legal": r"(?i)\b(licen[cs]e[ds]?|copyright|all rights reserved)\b",
    "contact": r"[\w.+-]+@[\w-]+\.\w+|\+\d+ \(\d+\)",
    "tabular": r" \| [^|\n]+ \| ",
}


def with_topic(docs: DataFrame, topics: dict[str, str] | None = None) -> DataFrame:
    """Add the column ``topic``: the name of the first pattern found in the text, else "general"."""
    rules = (TOPICS if topics is None else topics).items()
    topic = reduce(lambda rest, rule: F.when(F.col("text").rlike(rule[1]), rule[0]).otherwise(rest),
                   reversed(list(rules)), F.lit("general"))
    return docs.withColumn("topic", topic)


def _tokens(text: Column) -> Column:
    """Words of a text, at least 1 so that an empty document can be drawn too."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("double")


def _fill(cells: DataFrame, target: Column, group: Column | str) -> DataFrame:
    """Multiply ``factor`` within each group by one number so that the group gives ``target`` tokens.

    A cell gives its tokens times its factor, but never more than it has.  It is used up if the
    group still stays within its target when this cell's factor reaches 1.
    """
    whole = Window.partitionBy(group)
    lower = whole.orderBy("factor").rowsBetween(Window.unboundedPreceding, -1)
    part = F.col("tokens") * F.col("factor")
    others = F.coalesce(F.sum(part).over(lower), F.lit(0.0))
    fuller = F.sum("tokens").over(whole) - F.coalesce(F.sum("tokens").over(lower), F.lit(0.0))
    marked = cells.withColumn("_used_up", F.coalesce(fuller + F.try_divide(others, F.col("factor")) <= target, F.lit(False)))
    used = F.sum(F.when(F.col("_used_up"), F.col("tokens")).otherwise(0.0)).over(whole)
    open_part = F.sum(F.when(F.col("_used_up"), 0.0).otherwise(part)).over(whole)
    times = F.coalesce(F.try_divide(target - used, open_part), F.try_divide(F.lit(1.0), F.min("factor").over(whole)), F.lit(1.0))
    return marked.withColumn("factor", F.col("factor") * times).drop("_used_up")


def _weight(name: str, shares: dict[str | None, float] | None, evenness: float) -> Column:
    """What each value of a property weighs in the mixture, by the tokens of all cells."""
    present = F.sum("tokens").over(Window.partitionBy(name))
    if shares is None:
        return F.pow(present, F.lit(1 - evenness))
    if min(shares.values(), default=0) < 0 or sum(shares.values()) > 1 + 1e-9:
        raise ValueError(f"the shares of {name} must not be negative or sum to more than 1")
    given = F.coalesce(F.lit(None).cast("double"), *[F.when(F.col(name).eqNullSafe(F.lit(value)), F.lit(float(weight)))
                                                      for value, weight in shares.items()])
    unnamed = F.sum(F.when(given.isNull(), F.col("tokens"))).over(Window.partitionBy(F.lit(1)))
    return F.coalesce(given, present / unnamed * max(0.0, 1 - sum(shares.values())))


def rake(cells: DataFrame, properties: Sequence[str], share: float, evenness: float = 0.0,
         targets: dict[str, dict[str | None, float]] | None = None, tolerance: float = 1e-4, most_rounds: int = 200) -> DataFrame:
    """Fit the tokens wanted of each cell to the target shares of every property.

    ``cells`` has the properties and ``tokens``.  ``targets`` gives shares of the mixture per
    property and value; values that it does not name divide the rest as they do now, and get
    nothing if there is no rest.  A property without targets takes its present shares to the power
    1 - ``evenness``.  A value with fewer tokens than its target gives all it has, and the others
    take up the lack, so that the mixture holds ``share`` of all tokens, or all that may be drawn
    if that is less.  Rounds end once no cell's probability moves by more than ``tolerance``, at
    the latest after ``most_rounds``; where targets contradict each other, the last property
    comes nearest to its own.  Adds ``wanted``.
    """
    everything = Window.partitionBy(F.lit(1))
    weights = {name: f"_weight_{name}" for name in properties}
    fitted = cells.withColumns({
        "_size": F.sum("tokens").over(everything) * share,
        **{column: _weight(name, (targets or {}).get(name), evenness) for name, column in weights.items()}})
    fitted = fitted.where(reduce(Column.__and__, [F.col(column) > 0 for column in weights.values()]))
    fitted = fitted.withColumn("_size", F.least("_size", F.sum("tokens").over(everything)))
    for name, column in weights.items():
        present = F.sum("tokens").over(Window.partitionBy(name))
        fitted = _fill(fitted.withColumn("factor", F.col(column) / present), F.col("_size"), F.lit(1)).withColumn(
            f"_target_{name}", present * F.least(F.lit(1.0), "factor")).drop(column)
    fitted = stored(fitted.withColumn("factor", F.lit(1.0)), "raked-cells")
    chance = F.least(F.lit(1.0), "factor")
    for _ in range(0, most_rounds, 4):  # four rounds in one plan
        for _ in range(4):
            fitted = fitted.withColumn("_before", chance)
            for name in properties:
                fitted = _fill(fitted, F.col(f"_target_{name}"), name)
        fitted = stored(fitted, "raked-cells")
        moved = fitted.agg(F.max(F.abs(chance - F.col("_before")))).first()[0]
        if moved is None or moved <= tolerance:
            break
    return fitted.select(*cells.columns, (F.col("tokens") * chance).alias("wanted"))


def sample_mixture(docs: DataFrame, share: float = 0.5, evenness: float = 0.3, seed: int = 42,
                   properties: Sequence[str] = PROPERTIES, keep: Sequence[str] = (),
                   targets: dict[str, dict[str | None, float]] | None = None) -> DataFrame:
    """Draw documents so that their tokens follow the raked shares.

    ``docs`` needs doc_id, text and the ``properties``; other columns are ignored.  ``targets``
    may state the shares wanted, as in ``{"source": {"web": 0.4, "books": 0.3}}`` (see ``rake``).
    A missing property is a value of its own, a missing text counts as empty.  Returns one row per document:
    doc_id, the columns ``keep``, the properties, tokens, probability and sampled.  Draws depend on doc_id and ``seed``
    alone, so repeated rows are drawn together and a repeated run draws the same documents.
    """
    sized = stored(docs.select("doc_id", *keep, *properties, _tokens(F.col("text")).alias("tokens")), "document-sizes")
    cells = stored(sized.groupBy(*properties).agg(F.sum("tokens").alias("tokens")), "cells")
    few = cells.coalesce(1 + cells.count() // 1_000_000)  # up to a million cells lie in one task and need no shuffles
    chances = rake(few, properties, share, evenness, targets).select(
        *[F.col(name).alias(f"_{name}") for name in properties], (F.col("wanted") / F.col("tokens")).alias("probability"))
    same = reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in properties])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    probability = F.coalesce("probability", F.lit(0.0))  # cells that the targets leave out
    return sized.join(chances, same, "left").select(
        "doc_id", *keep, *properties, F.col("tokens").cast("long").alias("tokens"), probability.alias("probability"),
        (draw < probability).alias("sampled"))
