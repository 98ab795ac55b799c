"""Lookups against the registration database: display owners, contracts and zone names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.samples import LINE

# Availability target (%) and repair-time SLA (minutes) for a company without a contract.
DEFAULT_TARGET = 95.0
DEFAULT_SLA_MINUTES = 45


def registry_owner(registry: DataFrame) -> DataFrame:
    """(mac, display_id, company_id): the registry row with the lowest idDisplay for each MAC."""
    return (registry.groupBy(F.col("mac_addres").alias("mac"))
            .agg(F.min_by(F.struct(F.col("idDisplay").alias("display_id"), F.col("fkEmpresa").alias("company_id")),
                          F.col("idDisplay")).alias("o"))
            .select("mac", "o.display_id", "o.company_id"))


def resolve_display_owner(telemetry: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines whose MAC is registered, with the registry's display and company; and the rejects.

    The registry reduced to one row per MAC is small next to telemetry and is joined by hash; the
    planner broadcasts it when its measured size allows."""
    lines = telemetry.select(*LINE, "mac").dropDuplicates(LINE)
    owners = registry_owner(registry)
    matched = lines.join(owners, "mac").select(*LINE, "mac", "display_id", "company_id")
    rejects = lines.join(owners, "mac", "left_anti").select(*LINE, "mac")
    return matched, rejects


def companies(telemetry: DataFrame, contracts: DataFrame) -> DataFrame:
    """Distinct companies seen in telemetry or holding a contract."""
    seen = telemetry.select(F.col("id_empresa").alias("company_id")).where(F.col("company_id").isNotNull())
    return seen.union(contracts.select(F.col("fkEmpresa").alias("company_id"))).distinct()


def contracts_on(company_days: DataFrame, contracts: DataFrame) -> DataFrame:
    """(company_id, day, target): the contract valid at noon of each of a company's days, as far as it has one."""
    noon = F.col("day").cast("timestamp") + F.expr("INTERVAL 12 HOURS")
    return (company_days.join(contracts, F.col("company_id") == F.col("fkEmpresa"))
            .where((F.col("periodo_inicial") <= noon) & (noon <= F.col("periodo_final")))
            .groupBy("company_id", "day")
            .agg(F.max_by("metaDisponibilidade", F.struct("ultima_referencia", "metaDisponibilidade")).alias("target")))


def valid_contracts(contracts: DataFrame, now: dt.datetime) -> DataFrame:
    """(company_id, c): the contract valid at ``now`` with the latest revision (ties: larger target)."""
    return (contracts.where((F.col("periodo_inicial") <= F.lit(now)) & (F.lit(now) <= F.col("periodo_final")))
            .groupBy(F.col("fkEmpresa").alias("company_id"))
            .agg(F.max_by(F.struct(F.col("metaDisponibilidade").alias("target"), F.col("sla").alias("sla_minutes")),
                          F.struct("ultima_referencia", "metaDisponibilidade")).alias("c")))


def active_contract(contracts: DataFrame, telemetry: DataFrame, now: dt.datetime) -> DataFrame:
    """Per company seen in telemetry or with a contract: its valid contract, or the default target."""
    valid = valid_contracts(contracts, now)
    return (companies(telemetry, contracts).join(valid, "company_id", "left")
            .select("company_id",
                    F.coalesce(F.col("c.target"), F.lit(DEFAULT_TARGET)).alias("target"),
                    F.col("c.sla_minutes").cast("int").alias("sla_minutes"),
                    F.col("c").isNotNull().alias("has_contract")))


def contract_timeline(contracts: DataFrame) -> DataFrame:
    """Per company and unbroken span of time: the target and repair time in force (company_id, valid_from, valid_to,
    target, sla_minutes), both ends included.

    At every instant the valid contract with the latest revision counts, then the larger target, then the shorter
    repair time.  A company's contracts are cut only where one begins or ends, not by date.  Times in which no
    contract is valid have no row."""
    micros = contracts.select(
        F.col("fkEmpresa").alias("company_id"), F.unix_micros("periodo_inicial").alias("begin"), F.unix_micros("periodo_final").alias("end"),
        F.struct("ultima_referencia", F.col("metaDisponibilidade").alias("target"), (-F.col("sla")).alias("quick")).alias("terms")).where("begin <= end")
    cuts = micros.select("company_id", F.explode(F.array("begin", F.col("end") + 1)).alias("at")).distinct()
    by_time = Window.partitionBy("company_id").orderBy("at")
    pieces = cuts.withColumn("until", F.lead("at").over(by_time) - 1).alias("p").join(
        micros.alias("c"), (F.col("p.company_id") == F.col("c.company_id")) & F.col("at").between(F.col("begin"), F.col("end")))
    in_force = pieces.groupBy("p.company_id", "at", "until").agg(F.max("terms").alias("terms")).select(
        "company_id", "at", "until", F.struct("terms.target", "terms.quick").alias("terms"))
    same = (F.lag("until").over(by_time) + 1 == F.col("at")) & (F.lag("terms").over(by_time) == F.col("terms"))
    spans = in_force.withColumn("new", F.when(same, 0).otherwise(1)).withColumn("span", F.sum("new").over(by_time))
    return spans.groupBy("company_id", "span").agg(F.min("at").alias("a"), F.max("until").alias("b"), F.first("terms").alias("terms")).select(
        "company_id", F.timestamp_micros("a").alias("valid_from"), F.timestamp_micros("b").alias("valid_to"), "terms.target", (-F.col("terms.quick")).cast("int").alias("sla_minutes"))


def contract_terms(contracts: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per company, target and SLA of one of its contracts (no validity check), else the defaults.

    The pick is deterministic: the latest revision, then the larger target and SLA."""
    one = (contracts.groupBy(F.col("fkEmpresa").alias("company_id"))
           .agg(F.max_by(F.struct(F.col("metaDisponibilidade").alias("target"), F.col("sla").alias("sla_minutes")),
                         F.struct("ultima_referencia", "metaDisponibilidade", "sla")).alias("c")))
    return (companies(telemetry, contracts).join(one, "company_id", "left")
            .select("company_id",
                    F.coalesce(F.col("c.target"), F.lit(DEFAULT_TARGET)).alias("target"),
                    F.coalesce(F.col("c.sla_minutes"), F.lit(DEFAULT_SLA_MINUTES)).cast("int").alias("sla_minutes")))


def zone_names(zone_catalog: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Every zone id in use or in the catalog with its catalog name, or ``Zona <id>`` when unknown."""
    ids = (telemetry.select(F.col("id_zona").alias("zone_id")).where(F.col("zone_id").isNotNull())
           .union(zone_catalog.select(F.col("idZona").alias("zone_id"))).distinct())
    return with_zone_name(ids, zone_catalog)


def with_zone_name(rows: DataFrame, zone_catalog: DataFrame, zone_id: str = "zone_id", name: str = "zone_name") -> DataFrame:
    """Add the catalog name of ``zone_id``, or ``Zona <id>`` when the catalog lacks it."""
    names = zone_catalog.select(F.col("idZona").alias(zone_id), F.col("nome").alias("_name"))
    fallback = F.concat(F.lit("Zona "), F.col(zone_id).cast("string"))
    return rows.join(names, zone_id, "left").withColumn(name, F.coalesce("_name", fallback)).drop("_name")


def registry_reconciliation(telemetry: DataFrame, registry: DataFrame) -> DataFrame:
    """MACs with a problem: reporting but unregistered, registered but silent, registered twice."""
    reporting = telemetry.select("mac").distinct()
    registered = registry.groupBy(F.col("mac_addres").alias("mac")).agg(
        F.count("*").alias("registrations"), F.countDistinct("idDisplay").alias("ids"))
    unregistered = (reporting.join(registered, "mac", "left_anti")
                    .select("mac", F.lit("unregistered").alias("problem"), F.lit(0).cast("long").alias("registrations")))
    silent = (registered.join(reporting, "mac", "left_anti")
              .select("mac", F.lit("silent").alias("problem"), "registrations"))
    duplicate = (registered.where(F.col("ids") > 1)
                 .select("mac", F.lit("duplicate").alias("problem"), "registrations"))
    return unregistered.unionByName(silent).unionByName(duplicate)
