"""Text quality rules whose cutoffs limit, with a stated confidence, how many good documents they reject.

Each rule rejects documents that score above a cutoff. For every language and
rule, the documents labelled good are a holdout: the exact binomial tail of
their rejections tells whether a cutoff may reject more than the allowed share.
Cutoffs are tested from the loosest on until one fails, which needs no division of
the error level among them, and the last that passes is used. Half of the error level
is for all languages together, the rest is divided among them by their labels.
Languages with too few labels for a cutoff of their own take the common one, which
promises nothing for a single language; the report marks them as not guaranteed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.llm.textblocks import free_name
from txnscore.operators.joins import join_small
from txnscore.sources.workspace import ensure_checkpoint_dir

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Share of good documents that all rules together may reject in a language, and the probability that it is more.
FALSE_REJECTIONS, ERROR_LEVEL = 0.01, 0.05
#: Cutoffs tried for each rule, from the strictest.
CUTOFFS = [round(0.02 * step, 2) for step in range(1, 50)]


def _bind(value: Column, use) -> Column:
    """use(value), with value computed once per row."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, characters: str) -> Column:
    """How often characters of this regular-expression class occur; faster than translate() on long texts."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))).cast("long")


def repeated_words(words: Column, size: int = 5) -> Column:
    """Words inside a window of `size` successive words that the array holds more than once."""

    def covered(starts: Column) -> Column:
        """Words in windows at these ascending positions."""
        gaps = F.zip_with(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))), starts, lambda after, at: F.when(after.isNotNull(), F.least(after - at, F.lit(size))).otherwise(size))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def of_sorted(found: Column) -> Column:
        """found: (hash, position) of all windows, sorted."""
        equal = lambda a, b: F.coalesce(F.get(found, a)["hash"] == F.get(found, b)["hash"], F.lit(False))
        twice = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: equal(i, i - 1) | equal(i, i + 1))
        return _bind(F.sort_array(F.transform(twice, lambda i: F.get(found, i)["at"])), covered)

    def of_hashes(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda value, at: F.struct(value.alias("hash"), at.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(_bind(F.sort_array(pairs), of_sorted))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*[F.get(words, i + step) for step in range(size)]))
    return F.when(F.size(words) <= size, F.lit(0).cast("long")).otherwise(_bind(hashes, of_hashes))


def measures(text: Column) -> Column:
    """A struct of counts of the text: words, their characters, symbols, capitals, repeated lines and words. Null is empty.

    Words are separated by ASCII white space. A line that has a word and equals
    an earlier line is repeated; see `repeated_words` for words.
    """

    def of(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _count(text, SYMBOLS).alias("n_symbols"),
            _bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            _count(text, "A-Z").alias("n_capitals"),
        )

    text = F.coalesce(text, F.lit(""))
    return _bind(F.regexp_extract_all(text, F.lit(f"[^{SPACES}]+"), F.lit(0)), of)


def _field(counts: str | Column, name: str) -> Column:
    return F.col(f"`{counts}`.{name}") if isinstance(counts, str) else counts[name]


def _rules(counts: str | Column) -> dict[str, Column]:
    """What each rule compares with its cutoff: shares between 0 and about 1."""
    of = lambda name: _field(counts, name)
    return {"symbols": of("n_symbols") / F.greatest(of("word_chars"), F.lit(1)), "capitals": of("n_capitals") / F.greatest(of("word_chars"), F.lit(1)), "repeated_lines": of("n_dup_lines") / F.greatest(of("n_words"), F.lit(1)), "repeated_words": of("n_repeat_words") / F.greatest(of("n_words"), F.lit(1))}


def base_failed(counts: str | Column) -> Column:
    """Under ten words, or over a fifth of them in repeated windows."""
    n_words = _field(counts, "n_words")
    return (n_words < 10) | (100 * _field(counts, "n_repeat_words") > 20 * n_words)


def _log_gamma(x: Column) -> Column:
    """Stirling's series eight steps further on, for x >= 1; good to double precision."""
    y = x + 8
    product = x
    for step in range(1, 8):
        product = product * (x + step)
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, F.lit(3))) + 1 / (1260 * F.pow(y, F.lit(5)))
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + series - F.log(product)


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """P(X <= k) for X of the binomial distribution (n, rate); 1 where k is not below the mean, as no test needs more."""
    log_top = _log_gamma(n + 1.0) - _log_gamma(k + 1.0) - _log_gamma(n - k + 1.0) + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate))
    steps = F.least(k, (40 * F.sqrt(k) + 40).cast("long"))  # smaller terms vanish beside the first
    falling = F.aggregate(
        F.when(steps > 0, F.sequence(F.lit(0).cast("long"), steps - 1)).otherwise(F.array().cast("array<bigint>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda sums, i: _bind(sums["term"] * (k - i) * (1 - rate) / ((n - k + i + 1) * rate), lambda term: F.struct(term.alias("term"), (sums["total"] + term).alias("total"))),
        lambda sums: sums["total"],
    )
    return F.when(k >= n * rate, 1.0).otherwise(F.exp(log_top) * falling)


def cutoffs(measured: DataFrame, labels: DataFrame, counts: str = "counts") -> DataFrame:
    """(lang, limits, guaranteed): for each labelled language the cutoff of every rule, without those where no cutoff is safe.

    A language is guaranteed if its own labels prove each of its cutoffs.

    The row with a null lang is for all other languages. A common cutoff is
    loosened for a language until it rejects no more than the allowed share of the
    documents labelled good there. measured has doc_id, lang and the measures as
    `counts`. Documents that fail the base rules are no part of the holdout.
    Without labels nothing is returned.
    """
    ensure_checkpoint_dir(measured.sparkSession)
    rules = _rules(counts)
    good = labels.where("quality = 1").select("doc_id").distinct()
    scores = measured.where(~base_failed(counts)).select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), *[score.alias(name) for name, score in rules.items()]).join(good, "doc_id")
    # The first cutoff a score does not exceed tells which ones reject it, so one count for each suffices.
    level = lambda name: F.least(F.greatest(F.ceil(F.round(F.col(name) / CUTOFFS[0], 9)) - 1, F.lit(0)), F.lit(len(CUTOFFS)))
    levels = scores.select("lang", F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), level(name).alias("level")) for name in rules])).alias("r"))
    single = levels.groupBy("lang", "r.rule", "r.level").count().checkpoint()
    common = single.groupBy("rule", "level").agg(F.sum("count").alias("count")).withColumn("lang", F.lit(None).cast("string"))
    counted = single.unionByName(common).groupBy("lang", "rule").agg(F.sum("count").alias("n"), F.map_from_entries(F.collect_list(F.struct("level", "count"))).alias("by_level"))
    tried = counted.select("lang", "rule", "n", "by_level", F.posexplode(F.array(*map(F.lit, CUTOFFS))).alias("at", "cutoff"))
    rejected = F.aggregate(F.map_entries("by_level"), F.lit(0).cast("long"), lambda total, e: total + F.when(e["key"] > F.col("at"), e["value"]).otherwise(0))
    everything = single.groupBy("rule").agg(F.sum("count").alias("n_all"))
    tried = tried.select("lang", "rule", "cutoff", "n", rejected.alias("rejected")).join(F.broadcast(everything), "rule")
    share, part = FALSE_REJECTIONS / len(rules), F.when(F.col("lang").isNull(), 1.0).otherwise(F.col("n") / F.col("n_all"))
    # A stricter cutoff rejects all that a looser one does, so the strictest safe one ends the sequence of safe ones.
    safe = binomial_tail(F.col("n"), F.col("rejected"), share) <= part * ERROR_LEVEL / 2 / len(rules)
    tried = tried.withColumn("safe", safe).checkpoint()
    shared = tried.where("lang is null and safe").groupBy("rule").agg(F.min("cutoff").alias("common"))
    fits = (F.col("cutoff") >= F.col("common")) & (F.col("rejected") <= F.col("n") * share)
    best = tried.join(F.broadcast(shared), "rule", "left").groupBy("lang", "rule").agg(F.min(F.when(F.col("safe"), F.col("cutoff"))).alias("own"), F.min(F.when(fits, F.col("cutoff"))).alias("fitting"))
    cutoff = F.coalesce("own", "fitting")
    return best.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.when(cutoff.isNotNull(), F.struct("rule", cutoff.alias("cutoff"))))).alias("limits"), F.every(F.col("own").isNotNull() | cutoff.isNull()).alias("guaranteed"))


def _judged(docs: DataFrame, limits: DataFrame, counts: str | Column, kept: str, guaranteed: str) -> DataFrame:
    """docs with the verdict on their measures, and whether their language's cutoffs are proven. There are as many rows of limits as labelled languages.

    counts names a column with the measures or computes them. They are then bound inside the verdict: as
    columns of their own, a filter on it would compute them again for every rule.
    """
    limit, lang, common = free_name(docs, "limits"), free_name(docs, "limits_lang"), free_name(docs, "common_limits")

    def verdict(of: str | Column) -> Column:
        passes = ~base_failed(of)
        for name, score in _rules(of).items():
            own = F.when(F.col(lang).isNull(), F.col(common)[name]).otherwise(F.col(limit)[name])
            passes = passes & F.coalesce(score <= own, F.lit(True))
        return passes

    others = limits.where("lang is null").agg(F.first("limits").alias(common))
    joined = docs.join(F.broadcast(limits.where("lang is not null").toDF(lang, limit, guaranteed)), F.coalesce(docs["lang"], F.lit("")) == F.col(lang), "left").join(F.broadcast(others))
    proven = F.coalesce(guaranteed, F.coalesce(F.size(common), F.lit(0)) <= 0)  # without a cutoff there is nothing to prove
    return joined.withColumn(kept, verdict(counts) if isinstance(counts, str) else _bind(counts, verdict)).withColumn(guaranteed, proven).drop(lang, limit, common)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its counts, whether it fails the base rules, whether it is kept, and whether its language is guaranteed.

    In a guaranteed language the cutoffs reject at most FALSE_REJECTIONS of the good documents that pass the base
    rules, for all such languages at once with a probability of 1 - ERROR_LEVEL or more.

    A null text is empty and fails. Documents of a language with too few labels
    for a safe cutoff are judged by the cutoffs of all languages together, and by the
    base rules alone if there are none. No language is a language of its own. Repeated rows are judged alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = docs.select("doc_id", "lang", measures(F.col("text")).alias("counts")).checkpoint()
    judged = _judged(measured, cutoffs(measured, labels), "counts", "kept", "guaranteed")
    return judged.select("doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines", "counts.n_repeat_words", base_failed("counts").alias("base_failed"), "kept", "guaranteed")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that `quality_report` keeps, with their columns."""
    ensure_checkpoint_dir(docs.sparkSession)
    kept, guaranteed = free_name(docs, "kept"), free_name(docs, "guaranteed")
    labelled = join_small(docs.select("doc_id", "lang", "text"), labels.where("quality = 1").select("doc_id").distinct(), ["doc_id"], "left_semi")
    limits = cutoffs(labelled.select("doc_id", "lang", measures(F.col("text")).alias("counts")).checkpoint(), labels)
    return _judged(docs, limits, measures(F.col("text")), kept, guaranteed).where(f"`{kept}`").drop(kept, guaranteed)
