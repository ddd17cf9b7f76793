"""Allow or block pages by URL, using a few host and path rules and a large blocklist of individual URLs.

The blocklist is indexed with a blocked Bloom filter (Putze, Sanders and Singler, 2007), which stores all bits of
a URL in one 512-bit block. Pages that don't match the filter skip the shuffle. Only candidate matches are shuffled,
for an exact hash join with the blocklist that removes false positives. Everything runs in the JVM.
"""

import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftright,
    sort_array,
    split,
    substring_index,
    translate,
    when,
    xxhash64,
)

from rowlore import settings
from rowlore.functions.columns import hash_bucket
from rowlore.llm.frames import nest_columns, unnest_columns
from rowlore.operators.sizing import estimate_hash_row_bytes
from rowlore.operators.skew import input_partition, salted_join
from rowlore.sources.files import materialized

ALLOW, BLOCK = "allow", "block"

_BLOCK_WORDS = [f"word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_BLOCK_WORDS)
_BLOCK_ROW_BYTES = estimate_hash_row_bytes(1 + len(_BLOCK_WORDS))
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAMETER = r"(?i)^(utm_[^=]*|gclid|fbclid)(=|$)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule's verdict is {ALLOW!r} or {BLOCK!r}.")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class Blocklist:
    """The distinct ``canonical`` URLs of a blocklist, and the non-empty blocks of their Bloom filter."""

    urls: DataFrame
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, df: DataFrame, *, url: str = "url", bits_per_url: int = 16
    ) -> "Blocklist":
        """Build a blocklist, ignoring null, blank and duplicate entries.

        At 16 bits per URL, the false positive rate is about 0.1%. The filter size is capped at
        ``settings.BROADCAST_BYTES``: a longer list sends more pages to the join but doesn't change the verdicts.
        """
        urls = materialized(
            df.select(canonical_url(col(url)).alias("canonical")).dropna().distinct()
        )
        max_blocks = settings.BROADCAST_BYTES.of(df.sparkSession) // _BLOCK_ROW_BYTES
        block_count = max(
            1, min(max_blocks, -(-urls.count() * bits_per_url // _BLOCK_BITS))
        )
        blocks = urls.groupBy(hash_bucket(block_count, "canonical").alias("block")).agg(
            *(bit_or(mask).alias(word) for word, mask in _bits().items())
        )
        return cls(urls, materialized(blocks), block_count)

    def probe(self, df: DataFrame) -> DataFrame:
        """Add a ``possible`` flag for ``canonical`` URLs that match the Bloom filter. There are no false negatives."""
        all_bits_set = reduce(
            operator.and_,
            (col(word).bitwiseAND(mask) != 0 for word, mask in _bits().items()),
        )
        df = df.withColumn("block", hash_bucket(self.block_count, "canonical"))
        probed_df = df.join(broadcast(self.blocks), "block", "left")
        return probed_df.withColumn(
            "possible", coalesce(all_bits_set, lit(False))
        ).drop("block", *_BLOCK_WORDS)


def classify_urls(
    pages: DataFrame,
    blocklist: Blocklist,
    rules: Sequence[Rule] = (),
    *,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, a ``listed`` flag and the ``verdict``.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, blocklisted URLs
    are blocked and all others allowed. A URL that is null or lacks ``://`` has an empty host and path, and a null
    URL is never listed. Every row gets a verdict, including duplicates.
    """
    probed_df = blocklist.probe(
        nest_columns(pages, key=col(key), canonical=canonical_url(col(url)))
    )
    candidates = probed_df.filter("possible")
    entries = blocklist.urls.withColumn("listed", lit(True))
    salt_cols = ["key", input_partition()]
    joined_df = salted_join(
        candidates,
        entries,
        ["canonical"],
        "left",
        spread_by=salt_cols,
        hint="shuffle_hash",
    )
    flagged_df = joined_df.unionByName(
        probed_df.filter(~col("possible")), allowMissingColumns=True
    )

    raw_url = coalesce(col("row")[url], lit(""))
    host, path = (regexp_extract(raw_url, _HOST_AND_PATH, group) for group in (1, 2))
    flagged_df = flagged_df.withColumns(
        {"host": _ascii_lower(host), "path": path, "listed": isnotnull("listed")}
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    conditions = [(rule.fits(col("host"), col("path")), rule) for rule in sorted_rules]
    default_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    return unnest_columns(
        flagged_df,
        {
            "host": col("host"),
            "path": col("path"),
            "rule": coalesce(
                *(when(cond, str(rule)) for cond, rule in conditions),
                lit(None).cast("string"),
            ),
            "verdict": coalesce(
                *(when(cond, rule.verdict) for cond, rule in conditions),
                default_verdict,
            ),
            "listed": col("listed"),
        },
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, such as ``example.org/a?x=1&y=2``, or null if the result is empty.

    Strips the scheme, user info, ``www.``, ports 80 and 443, the host's trailing dot, the path's trailing slashes,
    tracking parameters and the fragment. Lowercases the host and sorts the remaining query parameters.
    """
    stripped = regexp_extract(
        btrim(url, lit(string.whitespace)),
        r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^#]*)",
        1,
    )
    authority = _ascii_lower(
        substring_index(regexp_extract(stripped, r"^[^/?]*", 0), "@", -1)
    )
    host = regexp_replace(authority, r"^www\.|\.?(:80|:443)?$", "")
    path = rtrim(regexp_extract(stripped, r"^[^/?]*([^?]*)", 1), lit("/"))
    params = split(regexp_extract(stripped, r"(?s)\?(.*)", 1), "&")
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
    )
    query = nullif(array_join(sort_array(non_tracking_params), "&"), lit(""))
    return nullif(concat_ws("?", concat(host, path), query), lit(""))


def _bits() -> dict[str, Column]:
    """Return the ``canonical`` URL's single-bit mask for each word of its block."""
    return {
        word: call_function("shiftleft", lit(1).cast("bigint"), _bloom_bit_index(index))
        for index, word in enumerate(_BLOCK_WORDS)
    }


def _bloom_bit_index(word_index: int) -> Column:
    return (
        shiftright(xxhash64(lit("bits"), "canonical"), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
