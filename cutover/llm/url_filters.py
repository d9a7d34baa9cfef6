"""Filtering pages by URL: ordered host and path rules, then a list of hosts.

The list is held in a cascade of Bloom filters. The first level encodes the
listed hosts, the second those other hosts of the corpus that the first wrongly
lets through, the third the listed hosts that the second holds wrongly, and so
on until no host is wrong. Over all hosts of the corpus the answer is therefore
exact, from a few bits for each listed host and without joining pages to the list.

A list of any length works the same way: its hosts are dealt by hash to as many
cascades as keep every level small, and a task holds only one of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import batch_of
from cutover.sources.tables import materialize, read_table

BITS_PER_KEY = 10
HASHES = 5
#: Bytes of one level, about. Longer lists are dealt to several cascades.
LEVEL_BYTES = 64 << 20
#: More than the share of unlisted hosts that a level wrongly lets through.
WRONGLY_HELD = 0.02

#: Host (with its subdomains), path prefix and verdict.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: Words in host names of sites that are never wanted.
UNWANTED = ("spam", "adult", "casino", "porn", "malware")

Level = tuple[np.ndarray, int]  # words of 64 bits, number of the level


def _lower_case(text: Column | str) -> Column:
    """A to Z in lower case, other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host of a URL column in lower case (A to Z only) and its path; both empty without ``://``."""
    found = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, found, k), F.lit("")) for k in (1, 2))
    return _lower_case(host), path


def longest_rule(host: str, path: str, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits a host and path, as text, and its verdict; null if none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col(host) == name) | F.col(host).endswith("." + name)) & F.col(path).startswith(start)
        text, verdict = F.when(fits, name + start).otherwise(text), F.when(fits, says).otherwise(verdict)
    return text, verdict


def bit_places(first: np.ndarray, second: np.ndarray, bits: int, level: int) -> np.ndarray:
    """The bits of each key in a level, from two hashes of the key; one row a key."""
    a, b = first.view(np.uint64), second.view(np.uint64)
    step = (a ^ (b >> np.uint64(7))) * np.uint64(2 * level + 0x9E3779B97F4A7C15)
    start = (b ^ (step >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    places = start[:, None] + np.arange(1, HASHES + 1, dtype=np.uint64) * (step | np.uint64(1))[:, None]
    return (places ^ (places >> np.uint64(32))) % np.uint64(bits)


def holds(levels: list[Level], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether the cascade lists each key. A key that a level does not hold is
    decided there: unlisted by an odd level, listed by an even one."""
    listed = np.full(len(first), len(levels) % 2 == 1)
    left = np.arange(len(first))
    for words, level in levels:
        at = bit_places(first[left], second[left], 64 * len(words), level)
        inside = (words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=1)
        listed[left[~inside]] = level % 2 == 0
        left = left[inside]
    return listed


def _level(keys: DataFrame, count: int, level: int) -> Level:
    """A Bloom filter of the keys (h1, h2). Tasks fill a filter each; only their set words are merged."""
    size = -(-count * BITS_PER_KEY // 64)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(size, np.uint64)
        for batch in batches:
            at = bit_places(*(c.to_numpy() for c in batch.columns), 64 * size, level).ravel()
            np.bitwise_or.at(words, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
        found = np.flatnonzero(words)
        yield batch_of((found, words[found].view(np.int64)), pa.schema([("at", pa.int64()), ("word", pa.int64())]))

    merged = keys.select("h1", "h2").mapInArrow(fill, "at long, word long").groupBy("at").agg(F.bit_or("word").alias("word"))
    words = np.zeros(size, np.uint64)
    table = merged.toPandas()
    words[table["at"].to_numpy()] = table["word"].to_numpy(np.int64).view(np.uint64)
    return words, level


def build_cascade(keys: DataFrame) -> list[Level]:
    """The cascade for all distinct ``keys`` (h1, h2, listed)."""
    levels: list[Level] = []
    wrong, side = keys.where("listed"), True
    while count := wrong.count():
        levels.append(_level(wrong, count, len(levels) + 1))
        side = not side
        # Keys of the other side that every level so far lets through.
        last = _member(keys.sparkSession, levels)
        wrong = keys.where(F.col("listed") == side).where(last("h1", "h2") != F.lit(side))
    return levels


def _member(spark: SparkSession, levels: list[Level]) -> Callable[..., Column]:
    shared = spark.sparkContext.broadcast(levels)

    def run(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(holds(shared.value, first.to_numpy(), second.to_numpy()))

    return F.arrow_udf(run, "boolean")


def cascades_needed(hosts: DataFrame) -> int:
    """How many cascades keep each level within ``LEVEL_BYTES``, about."""
    n, listed = hosts.agg(F.count(F.lit(1)), F.count_if("listed")).first()
    largest = max(listed, n * WRONGLY_HELD)
    return max(1, math.ceil(largest * BITS_PER_KEY / 8 / LEVEL_BYTES))


def judge_urls(pages: DataFrame, unwanted: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judges each URL of ``pages`` (page_id, url).

    The longest fitting rule decides. Without one, a page is blocked if its host is
    in the table ``unwanted`` (host; repeated and null ones and A to Z in capitals do
    no harm), and else allowed. A URL that is null or has no ``://`` has an empty host
    and path. Returns page_id, host, path, rule and verdict.
    """
    spark = pages.sparkSession
    host, path = host_and_path("url")
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    hashes = (F.xxhash64("host").alias("h1"), F.xxhash64(F.lit("host"), "host").alias("h2"))
    # Only the corpus's distinct hosts meet the list in a join, to build the cascades.
    names = unwanted.select(_lower_case("host").alias("host")).distinct().withColumn("listed", F.lit(True))
    hosts = parsed.select("host").distinct().join(names, "host", "left")
    hosts = materialize(hosts.select("host", *hashes, F.coalesce("listed", F.lit(False)).alias("listed")), "hosts")
    many = cascades_needed(hosts)
    dealt = F.pmod(F.xxhash64("host", F.lit("cascade")), F.lit(many))
    judged = []
    for k in range(many):
        own = dealt == k if many > 1 else F.lit(True)
        judged.append(parsed.where(own).withColumn("listed", _member(spark, build_cascade(hosts.where(own)))(*hashes)))
    rule, verdict = longest_rule("host", "path", rules)
    listed = F.when(F.col("listed"), "block").otherwise("allow")
    every = reduce(DataFrame.unionByName, judged)
    return every.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, listed).alias("verdict"))


def hosts_named(pages: DataFrame, words: tuple[str, ...] = UNWANTED) -> DataFrame:
    """A list of the hosts of ``pages`` that have one of some words in their names."""
    return pages.select(host_and_path("url")[0].alias("host")).where(F.col("host").rlike("|".join(words))).distinct()


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages their URLs block."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, hosts_named(pages))
