"""Judge URLs by a list of host and path rules, in DataFrame functions alone.

As browsers look up unsafe sites, every URL is expanded into the expressions that a rule could
have: suffixes of its host with leading directories of its path. Expressions and rules meet on a
short prefix of their digests; the whole digest and the rest of the path then confirm a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gavel.llm.texts import without

#: Hexadecimal digits of a digest that rules and URLs are joined on.
SHORT = 8
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash sign or the end; A-Z as a-z."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash sign or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.translate(path, "/", ""))


def _directory(path: Column, depth: Column) -> Column:
    """The path up to its slash number ``depth``; empty for 0."""
    return F.when(depth > 0, F.concat(F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/"))).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Adds host, path, rule and verdict to every row.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains, if the URL's
    path starts with the rule's. Of several, the longest (host and path together) wins, and of
    equal ones the verdict that sorts last, so block beats allow. ``rule`` is then its host and path
    in one; without any it is null and the verdict is ``default``.

    A URL that is null or has no ``://`` has an empty host and path and fits no rule. Rules with a
    null or an empty host are left out. Repeated rows stay; columns of the same names as the new
    ones are replaced; an empty table gives an empty table.
    """
    usable = (
        rules.where("host != '' and path is not null and verdict is not null")
        .select(F.translate("host", CAPITALS, SMALL).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
        .distinct()
        .withColumn("labels", F.size(F.split("rule_host", r"\.")))
        .withColumn("depth", _slashes(F.col("rule_path")))
    )
    digest = lambda host, path: F.sha2(F.concat(host, F.lit(" "), path), 256)
    keyed = usable.withColumn("rule_digest", digest(F.col("rule_host"), _directory(F.col("rule_path"), F.col("depth"))))
    # The host labels and directory depths that rules have, a few dozen pairs; no other expression can match.
    shapes = usable.select("labels", "depth").distinct().orderBy("labels", "depth").collect()

    parts = without(pages, "host", "path", "rule", "verdict").withColumn("host", host_of(F.col(f"`{url}`"))).withColumn("path", path_of(F.col(f"`{url}`")))
    places = parts.select("host", "path").where("host != ''").distinct()
    labels = F.split("host", r"\.")
    expressions = [
        F.when(
            (F.size(labels) >= s.labels) & (_slashes(F.col("path")) >= s.depth),
            digest(F.substring_index("host", ".", -s.labels), _directory(F.col("path"), F.lit(s.depth))),
        )
        for s in shapes
    ]
    expanded = places.withColumn("digest", F.explode(F.array_compact(F.array(*expressions) if expressions else F.array().cast("array<string>"))))
    met = (
        expanded.withColumn("short", F.substring("digest", 1, SHORT))
        .join(keyed.withColumn("short", F.substring("rule_digest", 1, SHORT)), "short")
        .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
    )
    rule = F.concat("rule_host", "rule_path")
    best = met.groupBy("host", "path").agg(F.max(F.struct(F.length(rule).alias("n"), F.col("rule_verdict").alias("verdict"), rule.alias("rule"))).alias("best"))
    return (
        parts.join(best, ["host", "path"], "left")
        .select(*[parts[f"`{c}`"] for c in parts.columns], F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
