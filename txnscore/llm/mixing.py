"""Document sampling that brings source, language and topic to target shares of the words.

Iterative proportional fitting scales the words of every combination of the
three until the totals of each agree with their targets. The probability to keep
the documents of a combination is in proportion to its scale, so that the sample has
a set share of all words. Combinations with too few words for their target are kept
whole, and the others make up for what these lack.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.llm.textblocks import free_name
from txnscore.sources.workspace import ensure_checkpoint_dir

#: Target shares are the present shares to this power, so large groups shrink and small ones grow.
FLATTEN = {"source": 0.7, "lang": 0.8, "topic": 0.9}
#: Share of all words that the sample is to have.
KEPT_WORDS = 0.5
#: Largest relative error of a total that is let be, and rounds after which the fit ends all the same.
TOLERANCE, ROUNDS = 0.01, 20
#: (topic, pattern): the first that occurs in a text is its topic.
TOPICS = [("legal", r"(?i)licen[sc]e|copyright"), ("contact", r"[\w.]+@[\w-]+\.\w"), ("web", r"https?://"), ("table", r" \| ")]


def topic(text: Column) -> Column:
    found = F.when(F.coalesce(text, F.lit("")) == "", "none")
    for name, pattern in TOPICS:
        found = found.when(text.rlike(pattern), name)
    return found.otherwise("prose")


def target_shares(cells: DataFrame, column: str) -> DataFrame:
    """(column, target): the share each value of the column is to have, from FLATTEN."""
    totals = cells.groupBy(column).agg(F.pow(F.sum("words"), F.lit(FLATTEN[column])).alias("power"))
    return totals.join(F.broadcast(totals.agg(F.sum("power").alias("all")))).select(column, (F.col("power") / F.col("all")).alias("target"))


def fitted(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """cells (a column per key of targets, and words) with fitted, their share after fitting; all columns without nulls.

    Each table of targets has a column's values and their target shares; cells of a value without one
    get nothing. The fit runs on these totals only, whose number does not grow with the words. Where no
    shares meet all targets, a warning tells how far the last round was off.
    """
    now = cells.withColumn("fitted", F.col("words").cast("double"))
    for column, target in targets.items():
        now = now.join(target.toDF(column, f"{column}_target"), column, "left").fillna(0.0, [f"{column}_target"])
    now, worst = now.checkpoint(), None
    for _ in range(ROUNDS):
        error = F.lit(0.0)
        for column in targets:
            total = F.sum("fitted").over(Window.partitionBy(column))
            now = now.withColumn(f"{column}_factor", F.coalesce(F.try_divide(f"{column}_target", total), F.lit(0.0)))
            now = now.withColumn("fitted", F.col("fitted") * F.col(f"{column}_factor"))
            error = F.greatest(error, F.when(F.col(f"{column}_target") > 0, F.abs(F.col(f"{column}_factor") - 1)).otherwise(0.0))
        now = now.withColumn("error", error).drop(*[f"{column}_factor" for column in targets]).checkpoint()
        worst = now.agg(F.max("error")).first()[0]
        now = now.drop("error")
        if worst is None or worst < TOLERANCE:
            break
    else:
        warnings.warn(f"after {ROUNDS} rounds a total is still {worst:.1%} off its target", stacklevel=2)
    return now.drop(*[f"{column}_target" for column in targets])


def chances(cells: DataFrame, kept_words: float = KEPT_WORDS) -> DataFrame:
    """cells (words, fitted and others) with p, the probability to keep a word: in proportion to fitted / words, and 1 at most.

    The factor grows until the expected words are the wanted share of all. Each
    round takes the words of the cells that are whole by now off the goal and
    divides the rest among the others.
    """
    scale, factor, whole = F.col("fitted") / F.col("words"), 0.0, -1
    while True:
        full = scale * factor >= 1
        total, full_words, rest, now_whole = cells.agg(F.sum("words"), F.sum(F.when(full, F.col("words")).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("fitted"))), F.count_if(full)).first()
        if not rest or now_whole == whole:
            break
        factor, whole = (kept_words * total - full_words) / rest, now_whole
    return cells.withColumn("p", F.least(scale * factor, F.lit(1.0)))


def mixed(docs: DataFrame, seed: int = 20, targets: dict[str, dict[str | None, float]] | None = None, topics: Column | None = None) -> DataFrame:
    """Every row of docs with topic, words, the probability to keep it and whether the sample keeps it.

    targets may give the target shares of the values of source, lang or topic; a value that it leaves
    out gets nothing. Without them the present shares are flattened. topics tells each row's topic in place of the text patterns.

    Null sources and languages are values of their own. Documents without words
    have no part in the totals and go along with their combination's probability, 1
    where it has none. The choice depends on the id and seed only, so repeated
    rows stay or go together. Columns of the same names are left, and the new ones get
    underscores.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = {name: free_name(docs, name) for name in ("topic", "n_words", "probability", "sampled")}
    text = F.coalesce("text", F.lit(""))
    described = docs.select(*[f"`{c}`" for c in docs.columns], F.coalesce(topic(F.col("text")) if topics is None else topics, F.lit("none")).alias(names["topic"]), F.regexp_count(text, F.lit(r"\S+")).cast("long").alias(names["n_words"]))
    keys = {"source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "lang": F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")), "topic": F.col(names["topic"])}
    cells = described.groupBy(*[key.alias(name) for name, key in keys.items()]).agg(F.sum(names["n_words"]).alias("words")).where("words > 0").checkpoint()
    wanted = {name: target_shares(cells, name) for name in keys}
    for name, shares in (targets or {}).items():
        total = sum(shares.values())
        prefix = "" if name == "topic" else "="  # as in keys
        wanted[name] = docs.sparkSession.createDataFrame([("" if value is None else prefix + value, share / total) for value, share in shares.items()], f"{name} string, target double")
    scales = fitted(cells, wanted)
    scales = chances(scales).select(F.struct(*keys).alias("cell"), "p")
    cell, p = free_name(described, "cell"), free_name(described, "p")
    chance = (F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit((1 << 53) - 1))) / float(1 << 53)
    joined = described.withColumn(cell, F.struct(*[key.alias(name) for name, key in keys.items()])).join(scales.toDF(cell, p), cell, "left")
    return joined.withColumn(names["probability"], F.coalesce(p, F.lit(1.0))).withColumn(names["sampled"], chance < F.col(names["probability"])).drop(cell, p)


def mixing_report(docs: DataFrame) -> DataFrame:
    """Each document's combination, words, probability and fate, without its text."""
    return mixed(docs.select("doc_id", "source", "lang", "text")).drop("text")
