"""Allowing or blocking pages by host and path rules and by a list of URLs. Built-in functions only."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from riskloom.llm.bloom import BlockedBloomFilter
from riskloom.llm.columns import pack_row, null_to_empty, unpack_row
from riskloom.llm.sparse_join import bloom_filtered_lookup
from riskloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters that tell where a visitor came from, not which page is meant.
TRACKING_PARAMETER_PATTERN = r"^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|$)"

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the URLs on a lower-case `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A to Z lower-cased; empty if there is none."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """One spelling for the URLs of a page; null without a host.

    Scheme, credentials, `www.`, default ports, doubled and final slashes, tracking parameters and the
    fragment are dropped, and the other parameters are sorted.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = regexp_replace(extract_path(url), r"/(?=/|$)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        _extract_url_part(url, 1) != "", concat_ws("?", concat(host, path), query)
    )


def filter_urls(
    pages: DataFrame,
    blocked: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `listed` to each row, judging its `url`.

    The longest rule that fits decides; among equally long ones the first given. Without one, a page is
    blocked if it is `listed`: if `blocked` has a `url` with the same canonical form. The pages' URLs alone
    probe a Bloom filter, and its possible hits are joined with the list itself. Only the confirmed hits then
    meet the pages, by `sparse_lookup`, so the length of the list never causes a page to be shuffled.

    A URL that is null or lacks `://` has an empty host and path and is allowed. Such entries of the list,
    and repeated ones, have no effect. Repeated pages all stay, and either table may be empty.
    """
    listed = materialize(
        blocked.select(canonical_url("url").alias("canonical")).distinct()
    ).dropna()
    bloom = BlockedBloomFilter.build(listed, "canonical", bits_per_url)
    # As a generator's output the URL is made canonical once, not again in every filter that reads it.
    rows = pack_row(pages, canonical=explode(array(canonical_url("url"))))
    possible = (
        bloom.probe(rows.select("canonical"), "canonical", "listed")
        .filter("listed")
        .distinct()
    )
    hits = materialize(listed.join(possible.hint("shuffle_hash"), "canonical"))
    rows = bloom_filtered_lookup(rows, hits, ["canonical"], "left")
    rows = rows.withColumns(
        {
            "host": extract_host("row.url"),
            "path": extract_path("row.url"),
            "listed": isnotnull("listed"),
        }
    )
    return unpack_row(
        rows.withColumn("fit", _longest_matching_rule(rules, col("host"), col("path"))),
        host=col("host"),
        path=col("path"),
        rule=col("fit.rule"),
        verdict=coalesce("fit.verdict", when(col("listed"), BLOCK).otherwise(ALLOW)),
        listed=col("listed"),
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(null_to_empty(url), _HOST_PATH_QUERY_PATTERN, group)


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    def if_fitting(rule: UrlRule) -> Column:
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(
            rule.path
        )
        return when(
            fits,
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return coalesce(
        *map(if_fitting, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>")
    )
