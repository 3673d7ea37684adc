"""Judge page addresses by rules for hosts and paths and by a list of blocked addresses.

The list is checked in two steps. A blocked Bloom filter, one 64-bit word per
block, lets through all listed addresses and a few others; only these are joined
with the list itself. The filter is sent to every executor, so other pages are never moved, unless the list is very long.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import stored

KEYS_PER_BLOCK = 6
BITS_PER_KEY = 5
#: Filters of up to so many blocks (16 bytes each) are sent to every executor; pages meet larger ones by shuffling.
BROADCAST_BLOCKS = 1_000_000
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The part between the host and ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` or ``m.``, path without a final slash, and the query without tracking parameters.

    Null if the address has no host.
    """
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^#?]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)=")))
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.lit("?"), F.array_join(kept, "&")))


def _block(key: str | Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(1), key), F.lit(blocks))


def _bits(key: str) -> Column:
    """A word with the key's bits set."""
    hashed, one = F.xxhash64(F.lit(2), key), F.lit(1).cast("bigint")
    out = F.lit(0).cast("bigint")
    for k in range(BITS_PER_KEY):
        at = F.shiftright(hashed, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        out = out.bitwiseOR(F.call_function("shiftleft", one, at))
    return out


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], listed: DataFrame, page_id: str = "page_id",
               url: str = "url") -> DataFrame:
    """The verdict on every page's address.

    ``rules`` are (allow or block, host, path). A rule fits its host and all
    subdomains, if the address's path starts with the rule's; the longest rule that fits
    decides. Other pages are blocked if their canonical address is that of an address in ``listed`` (one
    column), else allowed. Returns the page's id, ``host``, ``path``, ``rule`` (host and path of the
    deciding rule, or null) and ``verdict``. An address that is null or has no ``://`` is allowed.
    """
    blocked = stored(listed.select(canonical_url(listed[0]).alias("_key")).where("_key is not null").distinct(), "listed")
    blocks = blocked.count() // KEYS_PER_BLOCK + 1
    bloom = blocked.groupBy(_block("_key", blocks).alias("_block")).agg(F.bit_or(_bits("_key")).alias("_word"))
    if blocks <= BROADCAST_BLOCKS:
        bloom = F.broadcast(bloom)

    named = pages.select(F.col(page_id), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"),
                         canonical_url(F.col(url)).alias("_key"))
    rule = verdict = F.lit(None).cast("string")
    for action, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, action).otherwise(verdict)
    judged = named.withColumn("rule", rule).withColumn("verdict", verdict)

    # Pages without an address are spread by their ids.
    spread = F.coalesce("_key", F.col(page_id).cast("string"))
    listed_bits = F.col("_word").bitwiseAND(_bits("_key")) == _bits("_key")
    checked = judged.withColumn("_block", _block(spread, blocks)).join(bloom, "_block", "left").withColumn(
        "_possible", F.coalesce(F.col("verdict").isNull() & F.col("_key").isNotNull() & listed_bits, F.lit(False)))
    exact = checked.where("_possible").join(blocked.withColumn("_listed", F.lit(True)), "_key", "left")
    columns = [page_id, "host", "path", "rule"]
    return (checked.where("not _possible").select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
            .unionByName(exact.select(*columns, F.when(F.col("_listed"), "block").otherwise("allow").alias("verdict"))))
