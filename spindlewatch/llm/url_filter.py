"""URL allowlist and blocklist filtering, using a Bloom filter cascade to avoid a join."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    instr,
    left,
    length,
    lit,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)

from spindlewatch.llm.bloom_cascade import MAX_CASCADE_BYTES, BloomCascade
from spindlewatch.llm.corpus import coalesce_empty, url_host, url_path

# Keys have the form "<kind>:<host><path>", where kind is a rule's verdict, or "site" for a blocked site.
_ALLOW, _BLOCK, _SITE = "allow", "block", "site"
_SHAPES_SCHEMA = "array<struct<kind: string, labels: int, characters: int>>"


def _build_rule_entries(rules: DataFrame, blocked_sites: DataFrame | None) -> DataFrame:
    entries = rules.filter(col("verdict").isin(_ALLOW, _BLOCK)).select(
        "verdict", "host", coalesce_empty("path")
    )
    if blocked_sites is not None:
        entries = entries.union(blocked_sites.select(lit(_SITE), "host", lit("")))
    valid_entries = entries.toDF("kind", "host", "path").filter(
        "host != '' AND (path = '' OR startswith(path, '/'))"
    )
    return valid_entries.withColumn(
        "host", translate("host", ascii_uppercase, ascii_lowercase)
    )


def _candidate_keys(entries: DataFrame) -> Column:
    """Build a URL's lookup keys: a host suffix and path prefix for each distinct shape in ``entries``.

    A shape is an entry's kind, host label count and path length. Only the shapes are collected to the driver,
    and their number is bounded by the length of the longest entry.
    """
    shapes = entries.selectExpr(
        "kind", r"size(split(host, '\\.')) AS labels", "length(path) AS characters"
    ).distinct()
    shape_array = from_json(
        lit(shapes.agg(to_json(collect_list(struct("*")))).first()[0]), _SHAPES_SCHEMA
    )

    def build_key(shape: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -shape.labels
        )
        return concat(shape.kind, lit(":"), host_suffix, left("path", shape.characters))

    return transform(
        F.filter(shape_array, lambda shape: shape.characters <= length("path")),
        build_key,
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_sites: DataFrame | None = None,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the applied ``rule``, ``verdict`` and ``blocked_site`` for each page.

    A rule (``host``, ``path``, ``verdict``: allow or block) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest match wins; ties go to block rules, then to the lexicographically last.
    If no rule matches, a page is blocked when its host or a parent domain is in ``blocked_sites`` (``host``).

    The cascade is built over every candidate key of these pages, so there are no false positives. A null URL,
    or one without ``://``, has an empty host and path and is allowed. Entries with no host, an unknown verdict
    or a non-empty path that does not start with ``/`` are ignored. Duplicate rows get the same verdict, URLs may
    be any length, other columns are ignored, and empty input returns an empty result.
    """
    entries = _build_rule_entries(rules, blocked_sites)
    urls = pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
    keys = _candidate_keys(entries)
    cascade = BloomCascade.build(
        entries.selectExpr("concat(kind, ':', host, path) AS key"),
        urls.select(explode(keys).alias("key")),
        max_bytes,
    )

    def parse_key(key: Column) -> Column:
        kind = substring_index(key, ":", 1)
        entry = substr(key, instr(key, ":") + 1)
        return struct(
            length(entry).alias("length"), kind.alias("kind"), entry.alias("entry")
        )

    with_matches = urls.withColumn(
        "fits", transform(cascade.listed_among(keys), parse_key)
    )
    rule = array_max(F.filter("fits", lambda match: match.kind != _SITE))
    site = array_max(F.filter("fits", lambda match: match.kind == _SITE))
    verdict = coalesce(rule.kind, when(site.isNull(), _ALLOW).otherwise(_BLOCK))
    return with_matches.select(
        "page_id",
        "host",
        "path",
        rule.entry.alias("rule"),
        verdict.alias("verdict"),
        site.entry.alias("blocked_site"),
    )
