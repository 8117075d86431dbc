"""URL filters: prefix rules and a list of blocked URLs, looked up through a blocked Bloom filter.

Rules and listed URLs become keys of one exact table.  A Bloom filter over
those keys, of bounded size, sees every candidate key of every URL first;
only possible hits are shuffled to the exact hash join, which also removes
the filter's false positives.  All steps are native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.bloom import possible_hits

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

def host_of(url: Column) -> Column:
    """Lower-cased text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """One spelling of an address: no query, no fragment, no closing slash."""
    return F.concat(host, F.lit("/"), F.btrim(path, F.lit("/")))


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Allow or block every page by its URL.

    ``rules`` (host, path, verdict): a rule fits its host and all subdomains
    when the URL's path starts with the rule's; the longest fitting rule
    decides.  ``listed`` (host, path): without a fitting rule, a URL whose
    canonical form is listed is blocked, any other allowed.  Returns
    page_id, host, path, rule, verdict, listed; one row for each page row.
    A NULL URL, or one without ``://``, has an empty host and path and is
    allowed.  Rows of the lists that hold a NULL are ignored, repeats harmless.
    """
    own = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    folder_rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat(F.lit("rule "), "host", F.lit(" "), _folder(F.col("path"))).alias("key"),
        F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"), F.concat("host", "path").alias("rule"), "verdict", F.col("path").alias("prefix")).alias("entry"),
    )
    addresses = listed.dropna(subset=["host", "path"]).select(F.concat(F.lit("url "), canonical(F.col("host"), F.col("path"))).alias("key")).distinct()
    entries = folder_rules.unionByName(addresses, allowMissingColumns=True)
    # No rule is deeper than these, so no URL needs more candidate keys, however long it is.
    labels, folders = rules.dropna().agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))).first()
    parts, names = F.split("path", "/"), F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels or 1))), lambda n: F.array_join(F.slice(names, -n, n), "."))
    folder_keys = F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(folders or 0))),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, F.lit(1), F.greatest(n, F.lit(1))), "/"), F.lit("/"))),
    )
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(folder_keys, lambda f: F.concat(F.lit("rule "), s, F.lit(" "), f))))
    candidates = own.where("host != ''").select("host", "path").distinct().select("host", "path", F.explode(F.concat(keys, F.array(F.concat(F.lit("url "), canonical(F.col("host"), F.col("path")))))).alias("key"))
    hits = possible_hits(candidates, entries).join(entries.hint("shuffle_hash"), "key")
    judged = (
        hits.where("entry is null or startswith(path, entry.prefix)")
        .groupBy("host", "path")
        .agg(F.max("entry").alias("entry"), F.max(F.col("entry").isNull()).alias("listed"))
    )
    found = own.join(judged, ["host", "path"], "left")
    is_listed = F.coalesce("listed", F.lit(False))
    return found.select(
        "page_id", "host", "path", F.col("entry.rule").alias("rule"),
        F.coalesce("entry.verdict", F.when(is_listed, "block").otherwise("allow")).alias("verdict"),
        is_listed.alias("listed"),
    )
