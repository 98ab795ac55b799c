"""The operations report on a rebuilt week of one display, against the figures of a saved dashboard."""

import datetime as dt

import pytest

from fleetscope.plans import reports
from fleetscope.sources.catalog import SCHEMAS, Tables

AS_OF = dt.datetime(2026, 6, 6, 17, 45, 14)
START = dt.datetime(2026, 5, 30, 17, 45)
END = dt.datetime(2026, 6, 6, 17, 45)
REPAIRS = [2210.6, 2215.9, 3911.1]


def _minutes():
    t = START
    while t <= END:
        removed = t.date() in (dt.date(2026, 6, 1), dt.date(2026, 6, 3)) and dt.time(10, 1) <= t.time() <= dt.time(10, 31)
        if not removed:
            yield t
        t += dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def week(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("week")
    tel = []
    for i, t in enumerate(_minutes()):
        row = {f.name: None for f in SCHEMAS["telemetry_samples"].fields}
        row.update(arquivo=f"raw/dados_AA_{t:%d_%m_%Y}_gw000.csv", linha=i + 2, data_hora=f"{t:%d-%m-%Y %H:%M:%S}",
                   id_empresa=1, id_display=1, id_zona=1, mac="AA", ip="10.0.0.1", cpu_percentual=10.0,
                   ram_percentual=10.0, disco_percentual=10.0, latencia=5.0, boot_time="1, 2, 3")
        tel.append(row)
    spark.createDataFrame(tel, SCHEMAS["telemetry_samples"]).write.parquet(str(folder / "telemetry_samples.parquet"))
    created = dt.datetime(2026, 6, 1, 8, 0)
    issues = []
    for k in range(11):
        resolved = None
        if k < 3:
            resolved = (created + dt.timedelta(minutes=REPAIRS[k])).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "+0000"
        # Made-up issue texts for the test.
        issues.append({"id": str(k), "key": f"OPS-{k}", "fields": {
            "summary": "Display sem sinal", "status": "x", "priority": "x",
            "created": created.strftime("%Y-%m-%dT%H:%M:%S.000+0000"), "resolutiondate": resolved,
            "description": "Display sem sinal.\nZona: 1"}})
    exports = [{"export_id": 1, "fetched_at": AS_OF, "start_at": 0, "max_results": 100, "total": 11, "issues": issues}]
    spark.createDataFrame(exports, SCHEMAS["ticket_exports"]).write.parquet(str(folder / "ticket_exports.parquet"))
    contracts = [{"fkEmpresa": 1, "metaDisponibilidade": 95.0, "sla": 45, "periodo_inicial": dt.datetime(2026, 1, 1),
                  "periodo_final": dt.datetime(2026, 12, 31), "ultima_referencia": dt.datetime(2026, 1, 1)}]
    spark.createDataFrame(contracts, SCHEMAS["service_contracts"]).write.parquet(str(folder / "service_contracts.parquet"))
    spark.createDataFrame([(1, "Zona Norte")], SCHEMAS["zone_catalog"]).write.parquet(str(folder / "zone_catalog.parquet"))
    spark.createDataFrame([(1, "AA", 1)], SCHEMAS["display_registry"]).write.parquet(str(folder / "display_registry.parquet"))
    doc = reports.report_operations(Tables(spark, str(folder)), AS_OF, AS_OF).collect()
    assert len(doc) == 1
    return doc[0].document.asDict(recursive=True)["periodos"]


EXPECTED = {  # period: availability, downtime, health, change, risk, days to breach
    "semanal": (99.38, 62, 80, -20, "alto", 49),
    "duas_semanas": (99.69, 62, 80, -20, "alto", 213),
    "mensal": (99.86, 62, 80, -20, "alto", 1015),
}


@pytest.mark.parametrize("period", list(EXPECTED))
def test_period_figures(week, period):
    p = week[period]
    a, down, health, change, risk, dtb = EXPECTED[period]
    assert p["uptime"]["atual_pct"] == a
    assert p["downtime"]["atual_min"] == down
    assert p["saude_operacional"]["nota"] == health and p["saude_operacional"]["status"] == "degradada"
    assert p["saude_operacional"]["variacao_pts"] == change
    assert p["risco_operacional"]["nivel"] == risk
    assert p["risco_operacional"]["dias_para_violacao"] == dtb
    assert p["grafico_disponibilidade"]["real"] == [100.0, 100.0, 97.85, 100.0, 97.85, 100.0, 100.0, 100.0]
    assert p["grafico_disponibilidade"]["projecao"] == [100.0] * 4
    assert p["incidentes"] == {"abertos": 11, "fechados": 3, "percentual_dentro_sla": 0.0}
    assert p["mttr"]["medio_min"] == 2779.2
    assert p["downtime"]["formatado"] == "1h 02min"
    assert p["zonas"][0]["outages"] == 2
