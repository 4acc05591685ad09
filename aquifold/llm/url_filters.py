"""Allow or block pages by URL and propagate blocks to their aliases, using only DataFrame functions.

Redirects and canonical links identify two URLs as the same page. Their connected components form the alias groups, so
a blocked page cannot bypass the filter through a mirror, a short link or a chain of either.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.llm.components import connected_components
from aquifold.llm.frames import broadcast_join_if_small, deduplicate_by_id, stored

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Comments and scripts are matched only to skip the tags inside them.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first `://` up to `/`, `?`, `#` or the end; empty if there is none."""
    return _lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to `?`, `#` or the end; empty if there is no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Strip the URL parts that don't identify the page: scheme, default port, tracking parameters and fragment.

    Returns null if the URL has no host.
    """
    host = F.nullif(
        F.regexp_replace(extract_host(url), r"\.?(?::(?:80|443))?\z", ""), F.lit("")
    )
    query = F.regexp_replace(
        F.concat(F.lit("&"), F.regexp_extract(url, _URL_PARTS_PATTERN, 3)),
        "&utm_[^&]*",
        "",
    )
    return F.concat(
        host,
        F.lit("/"),
        F.substr(extract_path(url), F.lit(2)),
        F.lit("?"),
        F.substr(query, F.lit(2)),
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve `reference` against the `base` URL, following RFC 3986."""
    path, suffix = (
        F.regexp_extract(reference, r"(?s)([^?#]*)(.*)", group) for group in (1, 2)
    )
    origin = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    base_dir = F.regexp_extract(extract_path(base), r"(?s)^(.*)/", 1)
    absolute_path = F.when(path.startswith("/"), path).otherwise(
        F.concat(base_dir, F.lit("/"), path)
    )
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            F.concat(F.substring_index(base, "//", 1), reference),
        )
        .when(reference.startswith("?"), F.concat(origin, extract_path(base), suffix))
        .when(path == "", F.concat(F.substring_index(base, "#", 1), suffix))
        .otherwise(F.concat(origin, _remove_dot_segments(absolute_path), suffix))
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return F.replace(F.btrim(value, F.lit("\"' \t\r\n")), F.lit("&amp;"), F.lit("&"))


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return (url, target) for each canonical link and meta refresh redirect in a page's `html`."""
    tag = F.col("tag")
    tags = pages.select(
        "url",
        F.explode(F.regexp_extract_all("html", F.lit(_HTML_TAG_PATTERN), 1)).alias(
            "tag"
        ),
    )
    is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(?:^|\s)canonical(?:\s|$)"
    )
    is_refresh = tag.rlike("(?i)^meta") & (
        F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    )
    refresh_url = F.regexp_extract(
        _extract_attribute(tag, "content"),
        r"""(?i)^[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?(.*)""",
        1,
    )
    reference = (
        F.when(is_canonical, _extract_attribute(tag, "href"))
        .otherwise(refresh_url)
        .alias("reference")
    )
    links = tags.filter(is_canonical | is_refresh).select("url", reference)
    return links.select(
        "url", resolve_url(F.col("url"), F.col("reference")).alias("target")
    )


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` and its verdict, `ruling`, to rows of (page_id, url).

    Each URL is expanded to every suffix of its host, then to every path prefix whose length matches a rule for that
    suffix. Both lookups are equi-joins, so a host with many rules and many pages costs no more than any other.
    """
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    join_keys = _lower_ascii(F.col("host")).alias("domain"), F.coalesce(
        "path", F.lit("")
    ).alias("prefix")
    rule_table = stored(
        valid_rules.groupBy(*join_keys).agg(F.min("verdict").alias("ruling"))
    )
    prefix_lengths = stored(
        rule_table.select("domain", F.length("prefix").alias("length")).distinct()
    )
    max_depth = rule_table.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1

    suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    with_domain = urls.withColumn("host", extract_host(F.col("url"))).withColumn(
        "domain", F.explode(suffixes)
    )
    with_prefix = broadcast_join_if_small(
        with_domain, prefix_lengths, "domain", "left"
    ).withColumn("prefix", F.left(extract_path(F.col("url")), "length"))
    rule = F.concat("domain", "prefix")
    rule_match = F.struct(
        F.length(rule).alias("length"),
        F.length("domain").alias("depth"),
        rule.alias("rule"),
        "ruling",
    )
    matches = broadcast_join_if_small(
        with_prefix, rule_table, ["domain", "prefix"], "left"
    ).groupBy("page_id", "url")
    best_match = matches.agg(
        F.max(F.when(F.col("ruling").isNotNull(), rule_match)).alias("best")
    )
    return best_match.select("page_id", "url", "best.rule", "best.ruling")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page in `pages` (page_id, url, html) according to `rules`, which follow RULE_SCHEMA.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path. The longest rule wins,
    with ties going to the longer host, then to allow. A matched page takes the rule's verdict, so an explicit allow
    always holds. An unmatched page is blocked if a rule blocks any of its aliases, crawled or not, and is otherwise
    allowed. Allows are not propagated, because any page can claim to be an alias of an allowed one. `redirects`
    optionally adds (url, target) rows from a crawler's log to the links extracted from the pages.

    Returns (page_id, host, path, rule, verdict, alias_group, blocked_through). `alias_group` is the group's smallest
    normalized URL, and `blocked_through` is its smallest blocked URL if the block was inherited. A null URL or one
    without a host matches no rule and has no aliases. Rules without a host or a known verdict are ignored, and a null
    rule path matches every path. Null HTML has no links, and long HTML is never truncated.
    Rows with a null id are dropped, ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    crawled = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "url"
    )
    page_links = extract_page_links(crawled)
    links = stored(
        page_links
        if redirects is None
        else page_links.union(redirects.select("url", "target"))
    )
    alias_groups = connected_components(
        links.select(normalize_url(F.col("url")), normalize_url(F.col("target")))
    )

    linked_urls = links.select(
        F.lit(None).alias("page_id"), F.explode(F.array("url", "target")).alias("url")
    ).distinct()
    with_rule = _apply_rules(crawled.select("page_id", "url").union(linked_urls), rules)
    with_group = with_rule.withColumn("node", normalize_url(F.col("url"))).join(
        alias_groups, "node", "left"
    )
    members = stored(
        with_group.select(
            *with_rule.columns, F.coalesce("component", "node").alias("alias_group")
        )
    )
    blocked_groups = stored(
        members.filter(F.col("ruling") == BLOCK)
        .groupBy("alias_group")
        .agg(F.min("url").alias("cause"))
    )

    blocked_through = F.when(F.col("ruling").isNull(), F.col("cause"))
    return (
        members.filter(F.col("page_id").isNotNull())
        .join(blocked_groups, "alias_group", "left")
        .select(
            "page_id",
            extract_host(F.col("url")).alias("host"),
            extract_path(F.col("url")).alias("path"),
            "rule",
            F.coalesce(
                "ruling", F.when(blocked_through.isNull(), ALLOW).otherwise(BLOCK)
            ).alias("verdict"),
            "alias_group",
            blocked_through.alias("blocked_through"),
        )
    )
