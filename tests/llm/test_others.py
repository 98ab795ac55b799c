"""Web archives, vector search and personal data."""

import gzip
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import curve_search, links, personal_data, warc
from fleetscope.llm.storage import new_folder

PAGES = [(1, "http://a/ b", "<p>ü</p>"), (2, None, None), (3, "http://c", "<p>ü</p>"), (4, "http://d", ""), (5, "http://e", "x" * 100_000), (5, "http://e", "x" * 100_000)]


def test_archives_keep_equal_payloads_once(spark):
    path = new_folder(spark, "warc")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("refers_to", F.lit("own column"))
    warc.write_archives(pages, path)
    got = warc.read_archives(spark, path).orderBy("record_id").collect()
    assert [r["gap"] for r in got] == [None] * 6
    assert [(r["record_id"][10:-1], r["record_type"], r["refers_to"]) for r in got] == [
        ("1", "response", None), ("2", "response", None), ("3", "revisit", "<urn:page:1>"), ("4", "revisit", "<urn:page:2>"), ("5", "response", None), ("5", "response", None)]
    assert [(r["payload_bytes"], r["payload_digest"]) for r in got] == [(len((p[2] or "").encode()), warc.digest((p[2] or "").encode())) for p in PAGES]
    assert got[0]["payload"] == "<p>ü</p>".encode() and got[2]["payload"] == b""


def test_small_payloads_are_never_revisits_and_empty_tables_work(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    assert [r["page_id"] for r in warc.revisits(pages, min_bytes=1).collect()] == [3]
    path = new_folder(spark, "warc")
    warc.write_archives(pages.where("page_id > 9"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_salvage_finds_all_records_around_damage():
    # Deliberately corrupted: a broken member, noise between members, a plain record with a wrong length.
    members = [warc.record(i, "u", b"payload %d" % i * 50, None, "d") for i in range(6)]
    plain = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    broken = bytearray(members[1])
    broken[len(broken) // 2] ^= 0xFF
    data = members[0] + bytes(broken) + members[2] + b"noise \x1f\x8b\x08 noise" + plain + plain.replace(b"3", b"9") + members[3] + members[4][:-20]
    parts = list(warc.salvage(data))
    assert [p.start for p in parts] == [0, *[p.end for p in parts[:-1]]] and parts[-1].end == len(data)
    assert [p.gap is None for p in parts] == [True, False, True, False, True, False, True, False]
    assert [p.headers["warc-record-id"] for p in parts if p.gap is None and len(p.headers) > 2] == [f"<urn:page:{i}>" for i in (0, 2, 3)]


def test_salvage_reads_every_record_of_a_gzip_member():
    # Deliberately corrupted: the third of the records compressed together.
    records = [gzip.decompress(warc.record(i, "u", b"payload %d" % i, None, "d")) for i in range(5)]
    whole = list(warc.salvage(gzip.compress(b"".join(records))))
    assert [p.headers["warc-record-id"] for p in whole if p.gap is None] == [f"<urn:page:{i}>" for i in range(5)] and len(whole) == 5
    parts = list(warc.salvage(gzip.compress(b"".join([*records[:2], records[2].replace(b"payload 2", b"payload ?"), *records[3:]]))))
    assert [p.gap for p in parts] == [None, None, "digest differs", None, None]


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(1000, 1200)] + [(3, 1100)]
    got = {r["node"]: r["component"] for r in links.components(spark.createDataFrame(chain + hub + [(5, 5)], "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 3 for i in (3, 7, *range(1000, 1200))}}


def test_search_finds_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((30, 16))[rng.integers(0, 30, 1500)] + 0.1 * rng.standard_normal((1500, 16)))]
    odd = [(1500, None), (1501, [0.0] * 16), (1502, [None] * 16), (1503, [float("nan")] * 16), (1504, [1.0]), (1600, vectors[3][1]), (1600, vectors[3][1])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("curve", F.lit("own"))
    got = {}
    for r in curve_search.nearest(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    ids, x = np.asarray([*range(1500), 1600]), np.asarray([*(v for _, v in vectors), vectors[3][1]])
    assert set(got) == {*range(0, 1500, 100), 1600} and got[1600][0] == (3, 0.0)
    found = 0
    for q, hits in got.items():
        d = np.sqrt(((x - x[ids == q]) ** 2).sum(axis=1))
        assert all(abs(d[ids == v][0] - s) < 1e-12 for v, s in hits)
        found += len({v for v, _ in hits} & set(ids[np.lexsort((ids, np.where(ids == q, np.inf, d)))][:10].tolist()))
    assert found >= 0.9 * 10 * len(got)


def test_equal_vectors_are_found_by_their_smallest_ids(spark):
    rows = [(i, [1.0, 0.0]) for i in range(12_000)] + [(20_000 + i, [float(i), 1.0]) for i in range(30)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in curve_search.nearest(frame, F.col("vec_id").isin(3, 11_999, 20_001), k=4).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got == {3: [(i, 0.0) for i in (0, 1, 2, 4)], 11_999: [(i, 0.0) for i in range(4)], 20_001: [(i, 1.0) for i in range(4)]}
    same = curve_search.nearest(frame.where("vec_id < 3"), F.col("vec_id") == 1).orderBy("rank").collect()
    assert [tuple(r) for r in same] == [(1, 1, 0, 0.0), (1, 2, 2, 0.0)]


def test_search_of_few_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, -1.0])], "vec_id long, embedding array<double>")
    got = [tuple(r) for r in curve_search.nearest(frame, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 2**0.5), (0, 2, 2, 2**0.5)]
    assert curve_search.nearest(frame.where("vec_id > 5"), F.col("vec_id") == 0).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def spans_by_hand(text):
    found = []
    for k, (kind, pattern) in enumerate(PATTERNS.items(), 1):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) < 256 for x in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((m.start(), k, m.end()))
    return sorted(found)


def test_personal_data_by_plain_patterns(spark):
    # All addresses and numbers are made up for the test.
    texts = ["mail a.b@c.example, or x@y.z@w.example.org_q@r.s", "ünï 10.0.0.1 and 1.2.3.4.5.6.7.8 and 300.1.1.1 or 0001.2.3.04", "4111 1111 1111 1111 and 4111 1111 1111 1112",
             "call +1 (555) 555-0100 or +49 30 1234567 now", None, "", "@@@ . . 1", "7" * 50_000, "a." * 30_000 + "@", "+1 4111-1111-1111-1111 me@x.example", "é@a.b 1.1.1.1@x.y"]
    frame = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(0, texts[0], "own")], "doc_id long, text string, spans string")
    got = personal_data.with_spans(frame).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert [(s["start"], s["kind_no"], s["end"]) for s in r["spans"] if s["base"]] == spans_by_hand(r["row"]["text"])
    clean = {r["doc_id"]: r["text"] for r in personal_data.redacted(frame).collect()}
    assert clean[3] == "call [PHONE] or [PHONE] now" and clean[4] is None and clean[7] == texts[7] and clean[1].startswith("ünï [IP] and [IP].[IP] and 300.1.1.1")


def test_trees_add_numbers_that_look_like_personal_data(spark):
    # Made-up phone numbers; every fortieth lacks the plus sign that the pattern asks for.
    rng = np.random.default_rng(4)
    number = lambda plus: f"{plus}{rng.integers(1, 9)} ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"
    rows = [(i, f"please call {number('' if i % 40 == 0 else '+')} today, order {rng.integers(10**7, 10**8)} is ready") for i in range(400)]
    got = personal_data.with_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    missed = sum(not r["spans"] for r in got)
    wrong = sum("order" in r["row"]["text"][max(0, s["start"] - 7):s["start"]] for r in got for s in r["spans"])
    assert missed <= 2 and wrong == 0


@pytest.mark.parametrize("every", [10, 2])
def test_other_spellings_are_found_however_common(spark, every):
    # Made-up phone numbers and addresses; a tenth or half of them are spelled as the patterns do not ask for.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        other = i // 2 % every == 0
        number = f"{rng.integers(1, 9)} ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"
        name = f"{'abcdefgh'[rng.integers(8)]}.user{rng.integers(100)}"
        own = (number if other else f"+{number}") if i % 2 else f"{name} (at) mail (dot) example (dot) com" if other else f"{name}@mail.example.com"
        rows.append((i, f"please ask {own} today, order {rng.integers(10**7, 10**8)} of 2024-05-{rng.integers(10, 29)} 12 is ready"))
    got = {r["doc_id"]: r["text"] for r in personal_data.redacted(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = {i: f"please ask [{'PHONE' if i % 2 else 'EMAIL'}] today, {t.split(' today, ')[1]}" for i, t in rows}
    assert sum(got[i] != expected[i] for i in got) <= 2


def test_numbers_in_the_form_of_phones_stay_where_phones_do_not_stand(spark):
    # Made-up numbers: all phones have a plus, and the order numbers look like them without it.
    rng = np.random.default_rng(6)
    rows = [(i, f"call +{rng.integers(10**10, 9 * 10**10)} now, order {rng.integers(10**10, 9 * 10**10)} is ready") for i in range(400)]
    got = personal_data.with_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all([s["base"] for s in r["spans"] if s["kind"] == "phone"] == [True] for r in got)
