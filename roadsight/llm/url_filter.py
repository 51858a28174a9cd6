"""Verdicts on URLs from rules and from a list of blocked URLs.

A blocked Bloom filter of all listed URLs, in which every one sets its bits in one 64-bit
word, passes the few URLs that may be listed; an exact hash join with the list removes its
false positives. The rules are few and travel to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsight.operators.lookup import bounded_broadcast

MOST_BLOCKS = 1 << 20  # 8 MB; a longer list makes the filter less selective, never wrong
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to a slash, question mark or hash, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path without `www.` or `m.`, a closing slash, the query and the fragment."""
    host = F.regexp_replace(url_host(url), r"^(?:www|m)\.", "")
    return F.concat(host, F.regexp_replace(url_path(url), "/+$", ""))


def _bits(key: Column) -> Column:
    """The four bits of a key within its word."""
    bits = F.lit(0).cast("long")
    for shift in (0, 6, 12, 18):
        place = F.shiftright(key, shift).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """The filter's words over a column `key` of 64-bit hashes; Spark sets the bits, word by word."""
    blocks = 1 << int(np.ceil(np.log2(min(MOST_BLOCKS, max(16, keys.count() // 4)))))
    block = F.shiftright("key", 24).bitwiseAND(F.lit(blocks - 1)).alias("block")
    table = keys.groupBy(block).agg(F.bit_or(_bits(F.col("key"))).alias("bits")).toArrow()
    words = np.zeros(blocks, np.int64)
    words[table["block"].to_numpy()] = table["bits"].to_numpy()
    return words


def may_contain(key: Column, words: np.ndarray) -> Column:
    """Whether a key may be in the filter; never false for one that is."""

    @F.arrow_udf("boolean")
    def test(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            keys = column.to_numpy(zero_copy_only=False)
            found = np.ones(len(keys), bool)
            own = words[(keys >> 24) & (len(words) - 1)]
            for shift in (0, 6, 12, 18):
                found &= (own >> ((keys >> shift) & 63)) & 1 == 1
            yield pa.array(found)

    return test(key)


def _matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each address (url, host, path): url, best (length, rule, verdict)."""
    lengths = F.array(*[F.lit(row[0]) for row in rules.select(F.length("path")).distinct().collect()]).cast("array<int>")
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."))
    paths = F.array_distinct(F.transform(lengths, lambda length: F.substring(F.col("path"), F.lit(1), length)))
    asked = addresses.select("url", "path", F.explode(hosts).alias("host"))
    asked = asked.select("url", "host", F.explode(paths).alias("path"))
    name = F.concat("host", "path")
    best = F.max(F.struct(F.length(name).alias("length"), name.alias("rule"), "verdict")).alias("best")
    return asked.join(bounded_broadcast(rules.select("host", "path", "verdict")), ["host", "path"]).groupBy("url").agg(best)


def _listed(addresses: DataFrame, blocked: DataFrame) -> DataFrame:
    """Those addresses whose canonical form is that of a URL in `blocked`."""
    listed = blocked.select(canonical_url(F.col("url")).alias("canonical")).where("canonical <> ''").distinct()
    keys = bloom_filter(listed.select(F.xxhash64("canonical").alias("key")))
    asked = addresses.select("url", canonical_url(F.col("url")).alias("canonical"))
    return asked.where(may_contain(F.xxhash64("canonical"), keys)).join(listed, "canonical").select("url", F.lit(True).alias("listed"))


def url_verdicts(pages: DataFrame, rules: DataFrame, blocked: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every URL.

    `rules` has host, path and verdict (allow or block); a rule fits its host and all
    subdomains where the URL's path begins with the rule's, and the longest one decides (of
    equally long ones the last in alphabetical order). Where none fits, a URL is blocked if
    its canonical form is that of one in `blocked` (a column `url`), else allowed.
    Returns a row per page: key, host, path, rule (host and path, or null), verdict and
    listed. A null URL, or one without `://`, has an empty host and path and is allowed.
    Repeated pages keep their own rows; each different URL is judged once.
    """
    addresses = pages.select(F.col(url).alias("url")).where("url like '%://%'").distinct()
    addresses = addresses.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = pages.select(F.col(key).alias("page"), F.col(url).alias("url"))
    judged = judged.join(_matching_rules(addresses, rules), "url", "left").join(_listed(addresses, blocked), "url", "left")
    listed = F.coalesce("listed", F.lit(False))
    return judged.select(
        F.col("page").alias(key),
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(listed, "block").otherwise("allow")).alias("verdict"),
        listed.alias("listed"),
    )
