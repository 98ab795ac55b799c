"""Records of CSV texts in blocks, against a character-by-character reader."""

import datetime as dt
import random

import pytest

from fleetscope.plans import queries
from fleetscope.sources.csv_records import csv_records
from fleetscope.sources.raw_csv import upload_records

COLUMNS = ["a", "b"]


def read(text, columns=COLUMNS):
    """(linha, values...) of a text, one character at a time."""
    records, fields, value, state, line, start, raw = [], [], "", "start", 1, 1, ""
    for c in [*text, None]:
        if c is None or (c == "\n" and state != "quoted"):
            if c and value.endswith("\r") and raw.endswith("\r"):
                value, raw = value[:-1], raw[:-1]
            if raw.strip(" "):
                records.append((start, [*fields, value]))
            fields, value, state, raw = [], "", "start", ""
            line += 1
            start = line
            continue
        raw += c
        if state == "quoted":
            line += c == "\n"
            if c == '"':
                state = "closing"
            else:
                value += c
        elif state == "closing" and c == '"':
            value, state = value + c, "quoted"
        elif c == ",":
            fields, value, state = [*fields, value], "", "start"
        elif state == "start" and c == " ":
            pass
        elif state == "start" and c == '"':
            state = "quoted"
        else:
            value, state = value + c, "plain"
    if not records:
        return []
    names = [n.strip(" ") for n in records[0][1]]
    return [(n, *((dict(enumerate(r)).get(names.index(c)) or None) if c in names else None for c in columns)) for n, r in records[1:]]


def blocks_of(name, text, cuts):
    edges = [0, *sorted(cuts), len(text)]
    return [(name, i, text[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def test_random_texts_cut_anywhere(spark):
    """Made-up texts of the characters that matter, cut at random places, some blocks twice."""
    rng = random.Random(5)
    texts = {f"f{i}": rng.choice(["a,b\n", " b , a ,b\r\n", '\n  \n"a", "b"\n', 'b\n', 'x"\n,a\n', '"\n", a\r\n', ""])
             + "".join(rng.choices(['"', ",", "\n", "\r\n", "\r", " ", "x", "yz", '""', ',"', '",'], k=rng.randrange(60))) for i in range(400)}
    rows = []
    for name, text in texts.items():
        rows += blocks_of(name, text, [rng.randrange(len(text) + 1) for _ in range(rng.randrange(12))])
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    found = {name: [] for name in texts}
    for r in csv_records(spark.createDataFrame(rows, "arquivo string, bloco long, texto string"), COLUMNS).collect():
        found[r.arquivo].append(tuple(r)[1:])
    for name, text in texts.items():
        assert sorted(found[name], key=lambda r: r[0]) == read(text), repr(text)


def test_many_blocks_and_long_fields(spark):
    """More blocks than are followed in one go, and a quoted field of many lines and doubled quotes."""
    text = "a,b\n" + "".join(f'{i},"{i}\n"\n' for i in range(1500)) + '1,"' + 'line ""x""\n' * 50_000 + '"\n2,3'
    rows = blocks_of("f", text, range(7, 16_000, 5))
    got = csv_records(spark.createDataFrame(rows, "arquivo string, bloco long, texto string"), COLUMNS).orderBy("linha").collect()
    assert [tuple(r)[1:] for r in got] == read(text)


def test_no_blocks(spark):
    assert csv_records(spark.createDataFrame([], "arquivo string, bloco long, texto string"), COLUMNS).collect() == []


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_uploads_match_a_sequential_reader(spark, data_root, folder):
    got = queries.raw_upload_records(spark, f"{data_root}/{folder}")
    files = {}
    for r in spark.read.parquet(f"{data_root}/{folder}/raw_uploads.parquet").distinct().orderBy("arquivo", "bloco").collect():
        files[r.arquivo] = files.get(r.arquivo, "") + r.texto
    want = [(name, *row) for name, text in files.items() for row in read(text, got.columns[2:])]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_a_day_without_uploads_is_an_error(spark):
    rows = [("raw/processos_AA_22_01_2026_up000.csv", 0, "pid\n1"), ("raw/processos_AA_23_01_2026_up000.csv", 0, "pid\n2")]
    uploads = spark.createDataFrame(rows, "arquivo string, bloco long, texto string")
    day = dt.date(2026, 1, 22)
    assert [r.pid for r in upload_records(uploads, [day]).collect()] == ["1"]
    with pytest.raises(FileNotFoundError, match="2026-01-24"):
        upload_records(uploads, [day, dt.date(2026, 1, 24)])
