"""Allow and block decisions for page addresses, passed on to their redirects and canonical forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.llm.components import connected_components
from txnscore.sources.workspace import ensure_checkpoint_dir

#: (host, path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
#: Parts of a query that tell where a visitor came from, not which page it is.
_TRACKING = r"(?i)^(utm_\w+|gclid|fbclid|msclkid|dclid|yclid|mc_cid|mc_eid|igshid)(=|$)|^$"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'>\s]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'>\s]+)"""


def host(url: Column) -> Column:
    """Between the first :// and the path, query or fragment, with A-Z in lower case; empty without ://."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), upper, upper.lower()), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def address(url: Column) -> Column:
    """One form for addresses that name the same page: no scheme, www., fragment, tracking parameters, final slash or .html. Null without a host."""
    asked = F.array_join(F.filter(F.split(F.regexp_extract(url, _URL, 3), "&"), lambda part: ~part.rlike(_TRACKING)), "&")
    form = F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), r"(/|/index\.html?|\.html?)$", ""), F.when(asked != "", F.concat(F.lit("?"), asked)).otherwise(""))
    return F.when(host(url) != "", form)


def resolved(target: Column, url: Column) -> Column:
    """The full address of a link on the page at url; null for links that lead to no page, such as mailto:."""
    target = F.replace(target, F.lit("&amp;"), F.lit("&"))
    origin, folder = F.concat(F.lit("http://"), host(url)), F.regexp_replace(path(url), "[^/]*$", "")

    def step(done: Column, part: Column) -> Column:
        """. stays in the folder, .. leaves it."""
        return F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    def flat(place: Column) -> Column:
        """place, which begins with a slash, without . and .. in its path."""
        parts = F.split(F.regexp_replace(F.regexp_extract(place, r"^/([^?#]*)", 1), r"(^|/)(\.\.?)$", "$1$2/"), "/")
        return F.concat(F.lit("/"), F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/"), F.regexp_extract(place, r"(?s)[?#].*$", 0))

    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(target.startswith("/"), F.concat(origin, flat(target)))
        .when(target.rlike(r"^[^?#]"), F.concat(origin, flat(F.concat(F.when(folder == "", "/").otherwise(folder), target))))
        .when(target.startswith("?"), F.concat(origin, path(url), target))
    )


def matching_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, own): the longest rule for each distinct place whose host, or a parent domain of it, and path prefix fit."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = places.select("host", "path").distinct().withColumn("rule_host", F.explode(parents))
    fits = asked.join(rules.toDF("rule_host", "rule_path", "own"), "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    return fits.groupBy("host", "path").agg(F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "own")).alias("best")).select("host", "path", "best.rule", "best.own")


def url_report(pages: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of pages (page_id, url, html).

    The longest fitting rule decides. Other pages follow the pages they are
    linked to by redirects and canonical links, over any number of steps: if
    one of these is blocked by a rule and none is allowed by one, they are
    blocked, else allowed. A null url has an empty host and path, and is allowed.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    rules = rules if rules is not None else spark.createDataFrame(RULES, "host string, path string, verdict string")
    html, url = F.coalesce("html", F.lit("")), F.col("url")
    targets = F.array(*[F.when(F.lower(html).contains(word), F.regexp_extract(html, pattern, 1)) for word, pattern in (("canonical", _CANONICAL), ("refresh", _REFRESH))])
    seen = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), address(url).alias("address"), F.filter(F.transform(targets, lambda to: address(resolved(to, url))), lambda to: to.isNotNull()).alias("targets")).checkpoint()
    decided = seen.join(matching_rules(seen, rules), ["host", "path"], "left")
    groups = connected_components(seen.select("address", F.explode("targets").alias("target")))
    placed = decided.join(groups.withColumnRenamed("node", "address"), "address", "left").withColumn("group", F.coalesce("component", "address"))
    spread = placed.where("own is not null").groupBy("group").agg(F.max(F.col("own") == "block").alias("blocked"), F.max(F.col("own") == "allow").alias("allowed"))
    verdict = F.coalesce("own", F.when(F.col("blocked") & ~F.col("allowed"), "block").otherwise("allow"))
    return placed.join(spread, "group", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))
