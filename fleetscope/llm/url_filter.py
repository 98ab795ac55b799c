"""URL filters: allow and block rules for hosts and paths, looked up in a sorted array of digests."""

from __future__ import annotations

import os
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.storage import written

#: Entries of a list that is sent to every executor, some 500 MB on disk; a longer list is joined by shuffle.
MOST_ENTRIES = 5_000_000
URL = r"^[\s\S]*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FOUND = "rule string, verdict string"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text)


def entries(rules: DataFrame) -> DataFrame:
    """What the index stores: every rule as host and path in one text, with its verdict, and every host with
    the lengths of its rules' paths (a rule without a path is both at once)."""
    rules = rules.where("host <> '' and (path = '' or path like '/%') and verdict is not null")
    stored = rules.select(F.concat("host", "path").alias("entry"), "verdict", F.lit(None).cast("array<int>").alias("lengths")).unionByName(
        rules.groupBy("host").agg(F.collect_set(F.length("path")).alias("lengths")).select(F.col("host").alias("entry"), F.lit(None).cast("string").alias("verdict"), "lengths"))
    return stored.groupBy("entry").agg(F.max("verdict").alias("verdict"), F.max("lengths").alias("lengths"))


class DigestArray:
    """A memory-mapped table of texts, in order of their 64-bit digests."""

    def __init__(self, parquet: str):
        mapped = f"{parquet}.arrow"
        if not os.path.exists(mapped):  # the first worker on a machine lays the file out for mapping
            table = pq.read_table(parquet)
            digests = np.fromiter(map(digest, table["entry"].to_pylist()), np.uint64, len(table))
            order = np.argsort(digests)
            table = table.take(order).append_column("digest", pa.array(digests[order])).combine_chunks()
            own = f"{mapped}-{uuid4().hex}"
            with pa.OSFile(own, "wb") as out, pa.ipc.new_file(out, table.schema) as writer:
                writer.write_table(table)
            os.replace(own, mapped)
        self.table = pa.ipc.open_file(pa.memory_map(mapped)).read_all()
        self.digests = self.table["digest"].combine_chunks().to_numpy() if len(self.table) else np.empty(0, np.uint64)

    def find(self, texts: list[str]) -> np.ndarray:
        """The place of each text, or -1.  Texts with equal digests stand side by side and are told apart."""
        digests = np.fromiter(map(digest, texts), np.uint64, len(texts))
        at, found, wanted = np.searchsorted(self.digests, digests), np.full(len(texts), -1), pa.array(texts, pa.string())
        left = np.arange(len(texts))
        while len(left := left[at[left] < len(self.digests)]) and len(left := left[self.digests[at[left]] == digests[left]]):
            same = pc.equal(self.table["entry"].take(pa.array(at[left])), wanted.take(pa.array(left))).to_numpy()
            found[left[same]] = at[left[same]]
            left = left[~same]
            at[left] += 1
        return found


@lru_cache(maxsize=1)
def _opened(parquet: str) -> DigestArray:
    return DigestArray(parquet)


def _suffixes(name: str) -> list[str]:
    """A host and all domains above it."""
    labels = name.split(".")
    return [".".join(labels[i:]) for i in range(len(labels))]


def matches(index: DigestArray, hosts: list[str], paths: list[str]) -> pd.DataFrame:
    """The longest rule that fits each URL, and its verdict; null if none does."""
    domains = {h: _suffixes(h) for h in set(hosts)}
    known = sorted({d for above in domains.values() for d in above})
    places = index.find(known)
    held = places >= 0
    lengths = index.table["lengths"].take(pa.array(places[held])).to_pylist()
    ruled = {d: sorted(n) for d, n in zip(np.asarray(known, object)[held], lengths, strict=True) if n}
    tried = [(i, len(d) + n, len(d), d + p[:n]) for i, (h, p) in enumerate(zip(hosts, paths, strict=True))
             for d in domains[h] for n in ruled.get(d, ()) if n <= len(p)]
    places = index.find([t[3] for t in tried])
    verdicts = index.table["verdict"].take(pa.array(np.maximum(places, 0))).to_pylist() if tried else []
    best: list[tuple] = [(0, 0, None, None)] * len(hosts)
    for (i, size, of_host, rule), place, verdict in zip(tried, places.tolist(), verdicts, strict=True):
        if place >= 0 and verdict is not None and (size, of_host) > best[i][:2]:
            best[i] = (size, of_host, rule, verdict)
    return pd.DataFrame({"rule": [b[2] for b in best], "verdict": [b[3] for b in best]}, dtype=object)


def _by_shuffle(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """The same by joins: host, path, rule, verdict for every different URL that a rule fits."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = listed.where("lengths is not null").select(F.col("entry").alias("domain"), F.explode("lengths").alias("length"))
    tried = urls.select("host", "path").distinct().withColumn("domain", F.explode(above)).join(hosts, "domain").where(F.length("path") >= F.col("length"))
    rules = listed.where("verdict is not null").select(F.col("entry").alias("rule"), "verdict")
    fit = tried.withColumn("rule", F.concat("domain", F.left("path", "length"))).join(rules, "rule")
    return fit.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), F.length("domain"))).alias("found"))


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", most_entries: int = MOST_ENTRIES) -> DataFrame:
    """Every row of ``pages`` as struct row, with host, path, rule (null if none fits) and verdict of its url.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains where the URL's path starts
    with its own; the longest rule wins, then the one with the longer host.  Rules with a null, without a host, or
    with a path that does not begin with a slash fit nothing; of equal rules with different verdicts the last
    verdict in order of text counts.  URLs that no rule fits, null ones among them, get ``otherwise``.
    """
    urls = pages.select(F.struct("*").alias("row"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    listed = written(entries(rules), "url-rules")
    if listed.count() > most_entries:
        found = _by_shuffle(urls, listed).select(F.col("host").alias("h"), F.col("path").alias("p"), "found")
        judged = urls.join(found, (F.col("host") == F.col("h")) & (F.col("path") == F.col("p")), "left")
    else:
        file = written(listed.coalesce(1), "url-index").inputFiles()[0]
        urls.sparkSession.sparkContext.addFile(file)
        name = os.path.basename(file)

        @F.pandas_udf(FOUND)
        def lookup(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
            return matches(_opened(SparkFiles.get(name)), hosts.tolist(), paths.tolist())

        judged = urls.withColumn("found", lookup("host", "path"))
    return judged.select("row", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))
