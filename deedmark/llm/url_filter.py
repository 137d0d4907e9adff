"""URL filtering with host and path rules and a blocklist of any size.

A blocked Bloom filter of the blocklist is broadcast to rule out most rows without a shuffle. Only
candidate matches are shuffled and hash-joined with the blocklist to eliminate false positives.
Uses only built-in Spark SQL functions.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmark.llm.columns import (
    let,
    lower_ascii,
    null_to_empty,
    temp_column_name,
    with_struct_fields,
)
from deedmark.sources.tables import materialize_table

# Query parameters used only for traffic attribution.
TRACKING_PARAMETER = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|\z)"

# A block is a cache line of eight 64-bit words, and a URL sets one bit in each.
BLOCK_WORDS = 8
# Cap the filter at 64 MiB. A larger blocklist only sends more false positives to the exact join.
MAX_BLOCKS = 2**20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a `path` prefix on a lowercase `host` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?`, `#` or the end; empty if absent."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), r"://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query and fragment; empty if the URL has no `://`."""
    return F.regexp_extract(null_to_empty(url), r"://[^/?#]*([^?#]*)", 1)


def _normalize_path(path: Column) -> Column:
    """Drop empty and `.` path segments and resolve `..` segments."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment.isin("", "."), acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    return F.when(
        path.rlike(r"/\.{0,2}(/|\z)"),
        F.aggregate(F.split(path, "/"), F.lit(""), resolve_segment),
    ).otherwise(path)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null for null input.

    Strips the scheme, user info, `www.`, ports 80 and 443, fragment, tracking parameters and redundant
    path segments. Lowercases the host and sorts the remaining query parameters.
    """

    def canonicalize(address: Column) -> Column:
        authority = lower_ascii(F.regexp_extract(address, r"^[^/?#]*", 0))
        host = F.regexp_replace(authority, r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
        path = let(F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1), _normalize_path)
        params = F.split(F.regexp_extract(address, r"^[^?#]*\?([^#]*)", 1), "&")
        filtered_params = F.filter(
            params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER)
        )
        return F.concat_ws(
            "?",
            F.concat(host, path),
            F.nullif(F.array_join(F.sort_array(filtered_params), "&"), F.lit("")),
        )

    return F.when(
        F.isnotnull(url),
        let(
            F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", ""),
            canonicalize,
        ),
    )


def _bloom_block_index(url: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(n_blocks))


def _bloom_bit_masks(url: Column) -> list[Column]:
    """Return a single-bit mask for each word of a block, using a hash independent of the block index."""
    url_hash = F.xxhash64(F.lit("bits"), url)
    positions = (
        F.shiftrightunsigned(url_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(BLOCK_WORDS)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    ]


@dataclass(frozen=True)
class BlockList:
    """A blocklist's distinct canonical URLs and the non-empty blocks of their Bloom filter."""

    urls: DataFrame
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, entries: DataFrame, url_col: str = "url", bits_per_url: float = 16
    ) -> Self:
        """Build a blocklist, ignoring null, empty and duplicate URLs. 16 bits per URL gives ~0.1% false positives."""
        url = F.col("url")
        urls = materialize_table(
            entries.select(canonical_url(url_col).alias("url"))
            .filter(url != "")
            .distinct()
        )
        n_blocks = min(
            MAX_BLOCKS,
            max(1, math.ceil(urls.count() * bits_per_url / (64 * BLOCK_WORDS))),
        )
        bits = F.array(*map(F.bit_or, _bloom_bit_masks(url))).alias("bits")
        return cls(
            urls,
            materialize_table(
                urls.groupBy(_bloom_block_index(url, n_blocks).alias("block")).agg(bits)
            ),
            n_blocks,
        )

    def screen(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Flag rows whose `canonical_url` matches the Bloom filter: every listed URL, plus a few false positives."""
        url = F.col("canonical_url")
        block_col = temp_column_name()
        bits_col = temp_column_name()
        blocks = F.broadcast(self.blocks.toDF(block_col, bits_col))
        joined = df.join(
            blocks, _bloom_block_index(url, self.n_blocks) == F.col(block_col), "left"
        )
        bit_checks = (
            F.col(bits_col)[word].bitwiseAND(mask) != 0
            for word, mask in enumerate(_bloom_bit_masks(url))
        )
        might_contain = reduce(
            operator.and_, bit_checks, url.isNotNull() & F.col(bits_col).isNotNull()
        )
        return joined.withColumn(flag_col, might_contain).drop(block_col, bits_col)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add `listed`, an exact flag for whether the row's `canonical_url` is on the blocklist.

        The blocklist is deduplicated and materialized, so AQE can split join partitions skewed by a hot URL.
        """
        candidate_col = temp_column_name()
        entry_col = temp_column_name()
        flagged = self.screen(df, candidate_col)
        non_candidates = flagged.filter(~F.col(candidate_col)).withColumn(
            "listed", F.lit(False)
        )
        checked_candidates = (
            flagged.filter(F.col(candidate_col))
            .join(
                self.urls.toDF(entry_col).hint("shuffle_hash"),
                F.col("canonical_url") == F.col(entry_col),
                "left",
            )
            .withColumn("listed", F.col(entry_col).isNotNull())
        )
        return non_candidates.union(checked_candidates.drop(entry_col)).drop(
            candidate_col
        )


def filter_urls(
    pages: DataFrame,
    block_list: BlockList,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `canonical_url`, `listed`, `rule` and `verdict` to every row, including duplicates.

    The longest matching rule applies, and block takes precedence over allow on ties. If no rule
    matches, `rule` is null and the URL is blocked only if it is on the blocklist. Null and empty URLs
    are allowed, and long URLs are not truncated.
    """
    parsed = pages.withColumns(
        {
            "host": url_host(url_col),
            "path": url_path(url_col),
            "canonical_url": canonical_url(url_col),
        }
    )

    def build_decision(rule_name: str | None, verdict: Column) -> Column:
        return F.struct(
            F.lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    rule_decisions = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            build_decision(rule.name, F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    fallback_decision = build_decision(
        None, F.when(F.col("listed"), "block").otherwise("allow")
    )
    return with_struct_fields(
        block_list.mark(parsed), F.coalesce(*rule_decisions, fallback_decision)
    )
