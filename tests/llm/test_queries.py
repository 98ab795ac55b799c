"""What the ready-made queries return from a folder of tables, against plain Python over the same rows."""

import zlib
from base64 import b32encode
from collections import Counter, defaultdict
from hashlib import sha1, sha256

import pytest

from fleetscope.llm import queries
from tests.llm.data import SCHEMA, rows
from tests.llm.test_documents import WORD, groups_by_hand, shards_by_hand
from tests.llm.test_others import PATTERNS, spans_by_hand

# Made-up addresses and numbers, several kinds in one text and some that fail their check.
PERSONAL = ["write to a.b@c.example or call +49 30 1234567", "from 10.0.0.1, not 300.1.1.1, card 4111 1111 1111 1111", "ünï \U0001F600 x@y.example\nx@y.example 1.2.3.4"]
TEXTS = rows(n=40)
TEXTS += [(len(TEXTS) + i, t, "en", "s0", None, "x", 9, 0.5) for i, t in enumerate(PERSONAL)]
BY_ID = {r[0]: r for r in TEXTS}
PAGES = [(7, "http://a", "<p>ü</p>"), (3, "http://b", "<p>ü</p>"), (9, None, None), (8, "http://c", ""), (12, "http://d", "other"), (5, "http://e", "<p>ü</p>")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(TEXTS, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def n_words(text):
    return len(WORD.findall(text or ""))


def test_personal_data_digests_and_counts(spark, folder):
    got = {r["doc_id"]: r for r in queries.personal_data_spans(spark, folder).collect()}
    assert got.keys() == BY_ID.keys()
    kinds = list(PATTERNS)
    for doc_id, r in got.items():
        spans = [(kinds[k - 1], start, end) for start, k, end in spans_by_hand(BY_ID[doc_id][1])]
        count = Counter(kind for kind, *_ in spans)
        text = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert [r[f"n_{k}"] for k in kinds] == [count[k] for k in kinds]
        assert r["base_sha256"] == sha256(",".join(text).encode()).hexdigest()
        assert set(text) <= set(r["spans"].split(","))


def test_shards_hold_every_document_once(spark, folder):
    got = sorted(queries.balanced_shards(spark, folder).collect())
    texts = [(BY_ID[i][1] or "").encode() for i in sorted(BY_ID)]
    assert [(r["doc_id"], r["size"], r["text_crc32"]) for r in got] == [(i, len(t) + 1, zlib.crc32(t)) for i, t in zip(sorted(BY_ID), texts)]
    assert [r["shard"] for r in got] == shards_by_hand([len(t) + 1 for t in texts], 16)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert (r["law"], r["grown_shard"]) == ("bytes", None)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_languages_of_held_out_documents(spark, folder):
    got = {r["doc_id"]: r for r in queries.document_languages(spark, folder).collect()}
    assert got.keys() == BY_ID.keys()
    for doc_id, r in got.items():
        text = BY_ID[doc_id][1] or ""
        assert r["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in text)) and 0 <= r["score"] <= 1
    plain = [i for i in range(40) if i % 5 and got[i]["held_out"]]  # every fifth has a passage in another language
    assert plain and all(got[i]["lang_pred"] == BY_ID[i][2] for i in plain)


def test_mix_takes_whole_documents_near_their_target(spark, folder):
    got = queries.source_mix(spark, folder).collect()
    assert sorted(got) == sorted(queries.source_mix(spark, folder).collect())
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        source = BY_ID[r["doc_id"]][3]
        assert r["size"] == n_words(BY_ID[r["doc_id"]][1]) and r["taken"] in (0, r["size"], 2 * r["size"])
        size[source] += r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
    assert len(got) == len(BY_ID) and all(r["source_size"] == size[BY_ID[r["doc_id"]][3]] for r in got)
    weights = dict(zip(sorted(size, key=lambda s: (s is None, s or "")), (5, 2, 1, 5, 2, 1)))
    want, total = {}, 1.5 * sum(size.values())
    while len(want) < len(size):  # sources above their limit stop there, one at a time
        level = (total - sum(want.values())) / sum(w for s, w in weights.items() if s not in want)
        above = [s for s, w in weights.items() if s not in want and w * level > 2 * size[s]]
        want |= {above[0]: 2 * size[above[0]]} if above else {s: w * level for s, w in weights.items() if s not in want}
    assert target == pytest.approx(want)
    longest = {s: max(r["size"] for r in got if BY_ID[r["doc_id"]][3] == s) for s in size}
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in size)


def test_pages_are_read_back_with_their_ids(spark, folder):
    first = {}
    for page_id, _, html in sorted(PAGES, key=lambda p: p[0]):
        first.setdefault(html or "", page_id)
    want = []
    for page_id, _, html in PAGES:
        data, same = (html or "").encode(), first[html or ""]
        want.append((page_id, len(data), b32encode(sha1(data).digest()).decode(), *(("response", None) if same == page_id else ("revisit", same))))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    got = queries.page_archive(spark, folder).select(*columns).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_near_duplicate_groups(spark, folder):
    got = queries.near_duplicate_groups(spark, folder).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == groups_by_hand([r[:2] for r in TEXTS], 4, 85)
