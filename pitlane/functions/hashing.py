"""Reproducible assignment of keys to buckets.

A row's side of a split depends only on its key and a seed text, never on
partitioning or row order, so the same key lands on the same side in every
run, engine and cluster size: the bucket is the first eight hex digits of
md5(seed || key), read as an unsigned integer, modulo the bucket count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key, seed_text: str, buckets: int = 10000) -> Column:
    """Bucket in [0, buckets) of a key, from md5 of ``seed_text`` followed by the key's decimal text."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(seed_text), k.cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (value % F.lit(buckets)).cast("int")


def key_bucket(cols: list[str], buckets: int) -> Column:
    """A stable storage bucket for a key, used to rewrite only the parts of a table a batch touches."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")
