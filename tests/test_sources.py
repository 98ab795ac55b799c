import csv
import os

from pyspark.sql import functions as F

from fleetscope.plans import jobs
from fleetscope.sources.catalog import Tables
from fleetscope.sources.raw_csv import FEED_SCHEMAS, read_raw_csv, read_trusted


def _write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_raw_csv_round_trip_across_header_layouts(spark, sf_dir, tmp_path):
    tel = Tables(spark, sf_dir).telemetry_samples
    names = [r.arquivo for r in tel.select("arquivo").distinct().orderBy("arquivo").limit(2).collect()]
    rows = tel.where(F.col("arquivo").isin(names)).dropDuplicates(["arquivo", "linha"]).orderBy("arquivo", "linha").collect()
    cols = [c for c in tel.columns if c not in ("arquivo", "linha")]
    folder = tmp_path / "raw"
    folder.mkdir()
    expected = []
    for i, name in enumerate(names):
        file_rows = [r for r in rows if r.arquivo == name]
        # Second layout: older agent without temperatures, columns in another order, spaced header.
        layout = cols if i == 0 else [c for c in reversed(cols) if not c.startswith("temperatura")]
        header = layout if i == 0 else [f" {c} " for c in layout]
        _write_csv(folder / os.path.basename(name), header, [[r[c] for c in layout] for r in file_rows])
        for pos, r in enumerate(file_rows):
            d = r.asDict()
            d["linha"] = pos + 2
            if i == 1:
                for c in ("temperatura_atual", "temperatura_alta", "temperatura_critica"):
                    d[c] = None
            expected.append(d)
    got = read_raw_csv(spark, str(folder), "dados").collect()
    def key(d):
        return (d["arquivo"], d["linha"])
    got_d = sorted((r.asDict() for r in got), key=key)
    exp_d = sorted(expected, key=key)
    assert len(got_d) == len(exp_d)
    for g, e in zip(got_d, exp_d):
        for c, v in e.items():
            gv = g[c]
            if isinstance(v, float) and v != v:
                assert gv != gv, c
            else:
                assert gv == v, (c, gv, v)


def test_trusted_rerun_replaces_only_its_partitions(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    out = str(tmp_path / "lake")
    jobs.trusted_daily(t.telemetry_samples, t.process_samples, out)
    before = read_trusted(spark, f"{out}/trusted/telemetry").groupBy("company_id", "file_day").count().collect()
    day = sorted({r.file_day for r in before})[0]
    jobs.trusted_daily(t.telemetry_samples, t.process_samples, out, days=[day])
    after = read_trusted(spark, f"{out}/trusted/telemetry").groupBy("company_id", "file_day").count().collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    one = read_trusted(spark, f"{out}/trusted/telemetry", days=[day]).count()
    assert one == sum(r["count"] for r in before if r.file_day == day)


def test_ticket_and_owner_tables_round_trip(spark, sf_dir, tmp_path):
    from fleetscope.plans import queries
    t = Tables(spark, sf_dir)
    out = str(tmp_path / "lake")
    jobs.ticket_table(t.ticket_exports, out)
    jobs.owner_resolution(t.telemetry_samples, t.display_registry, out)
    assert spark.read.parquet(f"{out}/tickets").count() == queries.ticket_ingest(spark, sf_dir).count()
    owned = spark.read.parquet(f"{out}/owned_lines").count()
    rejected = spark.read.parquet(f"{out}/unregistered_lines").count()
    lines = t.telemetry_samples.select("arquivo", "linha").distinct().count()
    assert owned + rejected == lines
    jobs.top_process_documents(t, out)
    assert spark.read.text(f"{out}/client/top_processes").count() == queries.report_top_processes_documents(spark, sf_dir).count()


def test_known_columns_are_read_however_far_right_they_stand(spark, tmp_path):
    # A made-up file with a hundred unknown columns before a known one.
    known = next(f.name for f in FEED_SCHEMAS["dados"].fields if f.name not in ("arquivo", "linha") and f.dataType.simpleString() == "string")
    (tmp_path / "dados_AA_01_01_2026_gw001.csv").write_text(",".join([*(f"x{i}" for i in range(100)), known]) + "\n" + "0," * 100 + "here\n")
    assert [r[known] for r in read_raw_csv(spark, str(tmp_path), "dados").collect()] == ["here"]


def test_quoted_line_breaks_in_a_file_of_many_splits(spark, tmp_path):
    """Made-up process lists: every third command has a line break, and the file is read in splits of 20 kB."""
    names = [f"run {i}\n--all, \"now\"" if i % 3 == 0 else f"run {i}" for i in range(9000)]
    _write_csv(tmp_path / "processos_AA_01_01_2026_gw001.csv", ["pid", "nome"], enumerate(names))
    _write_csv(tmp_path / "processos_BB_01_01_2026_gw001.csv", ["nome", "pid"], [("x", 1)])
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_raw_csv(spark, str(tmp_path), "processos").orderBy("arquivo", "linha").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    assert [(r.pid, r.nome) for r in got] == [*enumerate(names), (1, "x")]
    assert [r.linha for r in got[:-1]] == [2 + i + (i + 2) // 3 for i in range(9000)]
