"""Credentials in texts, including weak candidates that only count beside a matching part.

Strong patterns (assigned secrets, access ids, long hexadecimal strings, links with
a password inside) are reported as they are. A bare key-like string, a user name
or an endpoint means little alone; it is reported when the part that completes it
stands near by. Hexadecimal strings complete nothing, as most of them are
checksums and commit ids beside ordinary links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.llm.textblocks import free_name
from txnscore.sources.workspace import ensure_checkpoint_dir

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
#: kind: (pattern, group whose length counts, its least length, role). Kinds without a role neither complete others nor need it.
KINDS = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)" + _ASSIGNED + r"([A-Za-z0-9+/_.=-]+)", 2, 6, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    "hex": (r"[0-9a-f]{24,}", 0, 24, ""),
    "user": (r"(?i)\b(user|username|login|account|client_?id)" + _ASSIGNED + r"([A-Za-z0-9@_.-]+)", 2, 3, "identifier"),
    "key": (r"(?<![A-Za-z0-9/+=_-])(?=[a-z0-9/+]*[A-Z])(?=[A-Z0-9/+]*[a-z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=_-])", 0, 40, "secret"),
    "endpoint": (r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""", 0, 8, "endpoint"),
    "url_login": (r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>/:@]*:([^\s"'<>/@]+)@""", 1, 1, ""),
}
#: The first kinds are counted and digested on their own.
STRONG = 3
#: Characters between two parts that belong together, at most.
SCOPE = 200
PLACEHOLDER = "[secret]"


def _matches(text: Column, rank: int) -> Column:
    """Spans (start, rank, end) of one kind, leftmost first and without overlaps; positions count code points."""
    pattern, group, least, _ = list(KINDS.values())[rank]
    empty = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    found = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))

    def step(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["before"])
        end = start + F.coalesce(F.length(m["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(m["part"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _all_matches(text: Column, ranks: range) -> Column:
    return F.array_sort(F.concat(*[_matches(text, rank) for rank in ranks]))


def _value_of(rank: Column, values: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), rank + 1)


def as_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", _value_of(s["rank"], list(KINDS)), s["start"], s["end"])), ",")


def _linked(found: DataFrame) -> DataFrame:
    """(key, extra): the weak spans of each text that a complementary part stands near to.

    A secret completes an identifier or an endpoint, and the other way round.
    Parts are first reduced to the outermost positions per text, stretch and
    role, so a stretch full of candidates costs no pairs. A span is in every
    stretch that it touches. Characters that are near enough to each other are in
    the same stretch or in successive ones.
    """
    width = SCOPE + 1
    roles = [role for *_, role in KINDS.values()]
    some = found.where(F.size("weak") > 0)
    role = _value_of(F.col("s.rank"), roles)
    row = lambda spans: some.select("key", F.explode(spans).alias("s")).where(role != "").select("key", "s", (role == "secret").alias("secret"))
    stretches = lambda more: F.explode(F.sequence(F.floor(F.col("s.start") / width) - more, F.floor((F.col("s.end") - 1) / width) + more))
    first, last = F.greatest("s.start", F.col("stretch") * width), F.least("s.end", (F.col("stretch") + 1) * width)
    parts = row(F.concat("strong", "weak")).withColumn("stretch", stretches(0)).groupBy("key", "stretch", "secret").agg(F.min(first).alias("first"), F.max(last).alias("last"))
    near = row(F.col("weak")).withColumn("stretch", stretches(1)).withColumn("secret", ~F.col("secret"))
    close = near.join(parts, ["key", "stretch", "secret"]).where(f"first - s.end <= {SCOPE} and s.start - last <= {SCOPE}")
    return close.groupBy("key").agg(F.collect_set("s").alias("extra"))


def _scan(docs: DataFrame) -> DataFrame:
    """(doc_id, key, strong, weak, extra); key identifies the text, on which alone the spans depend."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.concat_ws(":", F.xxhash64(text), F.length(text), F.crc32(text)).alias("key"), _all_matches(text, range(STRONG)).alias("strong"), _all_matches(text, range(STRONG, len(KINDS))).alias("weak")).checkpoint()
    return found.join(_linked(found), "key", "left").withColumn("extra", F.concat(F.coalesce("extra", F.array()), F.filter("weak", lambda s: s["rank"] == list(KINDS).index("url_login"))))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the numbers of strong spans, a digest of them, and all spans as kind:start:end.

    Null and empty texts have none. Repeated rows are reported once each.
    """
    strong = F.col("strong")
    count = lambda rank: F.size(F.filter(strong, lambda s: s["rank"] == rank)).cast("long")
    return _scan(docs).select(
        "doc_id",
        *[count(rank).alias(f"n_{kind}") for rank, kind in enumerate(list(KINDS)[:STRONG])],
        F.sha2(as_text(strong), 256).alias("base_sha256"),
        as_text(F.array_sort(F.concat(strong, "extra"))).alias("spans"),
    )


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents, with a placeholder in the text for every reported span; n_chars, if there, follows the text."""
    key, spans = free_name(docs, "key"), free_name(docs, "spans")
    text = F.coalesce("text", F.lit(""))
    hits = _scan(docs.select("doc_id", "text")).select(F.col("key").alias(key), F.array_sort(F.concat("strong", "extra")).alias(spans)).where(F.size(spans) > 0).dropDuplicates([key])
    joined = docs.withColumn(key, F.concat_ws(":", F.xxhash64(text), F.length(text), F.crc32(text))).join(hits, key, "left")

    def step(done: Column, s: Column) -> Column:
        """Overlapping spans share a placeholder."""
        piece = F.concat(F.substring("text", done["at"] + 1, s["start"] - done["at"]), F.lit(PLACEHOLDER))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], F.concat(done["pieces"], F.array(piece))).otherwise(done["pieces"]).alias("pieces"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    clean = F.aggregate(spans, start, step, lambda done: F.concat(F.array_join(done["pieces"], ""), F.substring("text", done["at"] + 1, F.length("text"))))
    out = joined.withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*[f"`{c}`" for c in docs.columns])
