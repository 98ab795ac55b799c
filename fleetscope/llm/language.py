"""Languages of multilingual texts: proportions by expectation-maximisation over n-gram likelihoods."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: Characters worked on at once; long batches are cut at documents.
CHUNK = 1 << 18
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all letter trigrams; where each word's begin; the text each word belongs to.

    A trigram is a letter with its two neighbours, where everything but letters counts as a space.
    """
    joined = (" " + " ".join(texts) + " ").lower() if texts else "  "
    sizes = [len(t) if t.isascii() else len(t.lower()) for t in texts]
    code = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[code]
    code = np.where(letter, code, 32)
    mixed = (code[:-2] * np.uint32(0x9E3779B1)) ^ (code[1:-1] * np.uint32(0x85EBCA6B)) ^ (code[2:] * np.uint32(0xC2B2AE35))
    inside = letter[1:-1]
    starts = np.flatnonzero(inside & ~letter[:-2])
    order = np.cumsum(inside) - 1
    ends = np.cumsum(np.asarray(sizes, np.int64) + 1)
    return (mixed[inside] >> np.uint32(16)).astype(np.int64), order[starts], np.searchsorted(ends, starts, "right")


@dataclass
class Languages:
    """Log-likelihood of every trigram bucket in every language."""

    names: list[str]
    table: np.ndarray

    def mixtures(self, texts: list[str]) -> np.ndarray:
        """Per text the share of its words in each language; all 0 without letters.

        Every word comes from one language.  If a mixture explains the words no better than the best
        single language by more than the penalty, the single language stands; otherwise languages are
        dropped, least share first, as long as the penalised likelihood rises.
        """
        share = np.zeros((len(texts), len(self.names)))
        grams, starts, text = _trigrams(texts)
        if not len(starts) or not self.names:
            return share
        words = np.add.reduceat(self.table[grams], starts, axis=0)
        words -= words.max(axis=1, keepdims=True)
        np.maximum(words, -30, out=words)  # one odd word must not decide alone
        first = np.flatnonzero(np.diff(text, prepend=-1))
        seen, n = text[first], np.diff(first, append=len(text))
        single = np.add.reduceat(words, first, axis=0, dtype=np.float64)
        best, chance = single.argmax(axis=1), np.exp(words)
        penalty = np.log(n + 1.0) + 3  # per language beyond the first
        active = np.ones((len(seen), len(self.names)), bool)
        pi, fit = _fit(chance, first, n, active, 6)
        mixed = np.flatnonzero(fit - single.max(axis=1) > penalty)
        result = np.zeros_like(pi)
        result[np.arange(len(seen)), best] = 1
        if len(mixed):
            rows = np.concatenate([np.arange(first[i], first[i] + n[i]) for i in mixed])
            chance, n, penalty = chance[rows], n[mixed], penalty[mixed]
            first = np.cumsum(n) - n
            active = active[mixed]
            pi, fit = _fit(chance, first, n, active, 20)
            open_ = np.ones(len(mixed), bool)
            for _ in range(len(self.names) - 1):
                least = np.where(active, pi, 2).argmin(axis=1)
                fewer = active.copy()
                fewer[np.arange(len(mixed)), least] = False
                open_ &= fewer.any(axis=1)
                fewer[~open_] = active[~open_]
                pi2, fit2 = _fit(chance, first, n, fewer, 20)
                open_ &= fit - fit2 <= penalty
                active[open_], pi[open_], fit[open_] = fewer[open_], pi2[open_], fit2[open_]
                if not open_.any():
                    break
            result[mixed] = pi
        share[seen] = result
        return share


def _fit(chance: np.ndarray, first: np.ndarray, n: np.ndarray, active: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions per text after some rounds of expectation-maximisation, and their log-likelihood."""
    pi = active / active.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        part = chance * np.repeat(pi.astype(np.float32), n, axis=0)
        part /= part.sum(axis=1, keepdims=True) + np.float32(1e-30)
        pi = np.add.reduceat(part, first, axis=0, dtype=np.float64) / n[:, None]
    total = np.einsum("ij,ij->i", chance, np.repeat(pi.astype(np.float32), n, axis=0))
    return pi, np.add.reduceat(np.log(total + np.float32(1e-30)), first, dtype=np.float64)


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for t in texts:
        part.append(t)
        size += len(t)
        if size >= CHUNK:
            yield part
            part, size = [], 0
    if part:
        yield part


def learn(labelled: DataFrame, max_weight: int = 4000) -> Languages:
    """Learn from all rows of ``labelled`` (text, lang).

    A language weighs as much as ``max_weight`` documents at most: beyond that its counts are scaled down, so
    that trigrams never seen are about as unlikely in a large language as in a smaller one.  Rows with null
    text or language are not used.  Without any row there is no language to find.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    have = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    if not have:
        return Languages([], np.zeros((BUCKETS, 0), np.float32))
    names = sorted(have)
    weight = np.asarray([min(1.0, max_weight / have[k]) for k in names])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(names), BUCKETS), np.int64)
        for batch in batches:
            langs, texts = batch["lang"].to_pylist(), batch["text"].to_pylist()
            for k, name in enumerate(names):
                for chunk in _chunks([t for t, x in zip(texts, langs, strict=True) if x == name]):
                    totals[k] += np.bincount(_trigrams(chunk)[0], minlength=BUCKETS)
        k, bucket = np.nonzero(totals)
        yield pa.record_batch({"k": k, "bucket": bucket, "n": totals[k, bucket]})

    found = rows.mapInArrow(count, "k long, bucket long, n long").groupBy("k", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((BUCKETS, len(names)), 0.1)
    counts[found["bucket"], found["k"]] += found["n"] * weight[found["k"]]
    return Languages(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def language_column(languages: Languages, text: Column) -> Column:
    """``lang`` (main language, or ``und``), ``score`` (its share of the words) and ``languages``, all shares.

    ``und`` with score 0 stands for null texts and texts without letters.
    """
    def infer(texts: pd.Series) -> pd.DataFrame:
        shares = [languages.mixtures(c) for c in _chunks(texts.fillna("").tolist())]
        share = np.concatenate(shares) if shares else np.zeros((0, len(languages.names)))
        names = np.asarray([*languages.names, UNDETERMINED], object)
        some = share.any(axis=1)
        top = np.where(some, share.argmax(axis=1), -1) if len(languages.names) else np.full(len(share), -1)
        score = share.max(axis=1, initial=0).clip(0, 1)
        return pd.DataFrame({"lang": names[top], "score": score,
                             "languages": [{names[k]: float(row[k]) for k in np.flatnonzero(row > 0)} for row in share]})

    return F.pandas_udf(infer, "lang string, score double, languages map<string,double>")(text)
