"""Filter pages by URL rules, propagating blocks across URL aliases.

Redirects and canonical links indicate that two URLs serve the same content, so a blocked site
cannot evade the filter under another URL. Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    inline,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from formbook.llm.components import connected_components
from formbook.llm.frames import unique_column_name, with_struct_fields
from formbook.sources.storage import ScratchSpace

ALLOW, BLOCK = "allow", "block"

# Comments and scripts are matched only so that tags inside them are skipped.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_PATTERN = r"""(?is)^link\b.*\srel\s*=\s*(?:"[^"]*|'[^']*|)\bcanonical\b"""
_REFRESH_PATTERN = r"""(?is)^meta\b.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
_REFRESH_URL_PATTERN = (
    r"""(?i)\scontent\s*=\s*["']?[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s]*)"""
)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``filter_urls`` from a short list of (verdict, host, path)."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias_of``, based on ``url`` and ``html``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path`` and may be any size. A rule matches
    URLs on its host or any subdomain whose path starts with the rule's path. The longest rule wins;
    ties prefer allow over block, then the longer host. Rules containing a null are ignored.

    A URL that matches no rule is blocked if canonical links, meta refreshes or the two-column table
    ``redirects`` connect it, in either direction and over any number of hops, to a URL blocked by a
    rule; ``alias_of`` is then the lexicographically smallest such URL. A URL allowed by a rule is
    always allowed, but that verdict does not propagate to its aliases. URLs that differ only in
    scheme or fragment are aliases even without a link.

    A null URL, or one without ``://``, has an empty host and path and no aliases, and is allowed.
    """
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(redirects)
    with ScratchSpace(pages.sparkSession, "url-verdicts") as scratch:
        links = scratch.store(links)
        urls = pages.select("url").union(links.select(explode(array("url", "target"))))
        urls_with_rules = _with_matching_rule(
            urls.where(col("url").contains("://")).distinct(), rules
        )
        edges = links.select(_normalize_url(col("url")), _normalize_url(col("target")))
        components = connected_components(edges, scratch).toDF("address", "component")
        nodes = urls_with_rules.withColumn("address", _normalize_url(col("url")))
        nodes = nodes.join(components, "address", "left")
        nodes = scratch.store(
            nodes.withColumn("component", coalesce("component", "address"))
        )
        blocked_urls = nodes.where(col("verdict") == BLOCK)
        blocked_components = scratch.store(
            blocked_urls.groupBy("component").agg(F.min("url").alias("alias_of"))
        )
        blocked_aliases = nodes.where(col("rule").isNull()).join(
            blocked_components, "component"
        )
        verdicts = blocked_aliases.withColumn("verdict", lit(BLOCK)).unionByName(
            nodes.where(col("rule").isNotNull()), allowMissingColumns=True
        )
        verdicts = scratch.keep(verdicts.select("url", "rule", "verdict", "alias_of"))

    temp_name = unique_column_name(pages)
    url = col("url")
    verdict_struct = col(temp_name)
    result = struct(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        verdict_struct["rule"].alias("rule"),
        coalesce(verdict_struct["verdict"], lit(ALLOW)).alias("verdict"),
        verdict_struct["alias_of"].alias("alias_of"),
    )
    joined = pages.join(
        verdicts.select(struct("*").alias(temp_name)),
        url == verdict_struct["url"],
        "left",
    )
    return with_struct_fields(joined, result).drop(temp_name)


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return the page ``url`` and absolute ``target`` of every canonical link and meta refresh."""
    tag = col("tag")
    reference = when(
        tag.rlike(_CANONICAL_PATTERN), regexp_extract(tag, _HREF_PATTERN, 1)
    )
    reference = reference.when(
        tag.rlike(_REFRESH_PATTERN), regexp_extract(tag, _REFRESH_URL_PATTERN, 1)
    )
    tags = array_remove(regexp_extract_all("html", lit(_LINK_OR_META_PATTERN), 1), "")
    return (
        pages.where(col("url").contains("://"))
        .select("url", explode(tags).alias("tag"))
        .select("url", replace(reference, lit("&amp;"), lit("&")).alias("reference"))
        .where(col("reference").rlike("^[^#]"))
        .select("url", _resolve_url(col("url"), col("reference")).alias("target"))
    )


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return _lower_ascii(coalesce(regexp_extract(url, r"://([^/?#]*)", 1), lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), lit(""))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to its host, path and query, or null if it has no host."""
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    query = regexp_extract(url, r"://[^?#]*([^#]*)", 1)
    return concat(nullif(extract_host(url), lit("")), path, query)


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL, as in RFC 3986, section 5.2."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        dot_segment_cases = when(segment == "..", parent).when(segment == ".", acc)
        return dot_segment_cases.otherwise(array_append(acc, segment))

    path = regexp_extract(reference, r"^[^?#]*", 0)
    base_dir = regexp_extract(extract_path(base), r"^(.*)/", 1)
    path = (
        when(path == "", extract_path(base))
        .when(path.startswith("/"), path)
        .otherwise(concat(base_dir, lit("/"), path))
    )
    segments = split(regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    origin = regexp_extract(base, r"^.*?://[^/?#]*", 0)
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            concat(regexp_extract(base, r"^.*?:", 0), reference),
        )
        .otherwise(concat(origin, path, regexp_extract(reference, r"[?#].*", 0)))
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct URL with its best matching ``rule`` and ``verdict``, or nulls if unmatched."""
    rules = rules.where(col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict",
        _lower_ascii(col("host")).alias("domain"),
        col("path").alias("prefix"),
    )
    host = extract_host(col("url"))
    depths = sequence(lit(1), size(split(host, r"\.")))
    host_suffixes = transform(
        depths, lambda n: call_function("substring_index", host, lit("."), -n)
    )
    rule_name = concat("domain", "prefix")
    precedence = length(rule_name), col("verdict") == ALLOW, length("domain")
    rule = when(
        rule_name.isNotNull(), struct(*precedence, rule_name.alias("rule"), "verdict")
    )
    join_condition = (col("suffix") == col("domain")) & col("path").startswith(
        col("prefix")
    )
    return (
        urls.select(
            "url",
            extract_path(col("url")).alias("path"),
            explode(host_suffixes).alias("suffix"),
        )
        .join(rules, join_condition, "left")
        .groupBy("url")
        .agg(F.max(rule).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
