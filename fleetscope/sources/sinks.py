"""Writers for the trusted layer and the report documents.

Trusted tables and quarantine are Parquet partitioned by company and file day with dynamic partition
overwrite, so rerunning a day replaces only the company-day partitions it produces.  Report documents
are JSON: one line per document under a folder per key, so no document has to fit in one task's
memory and a rerun replaces only its own keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partitions: Sequence[str] = ("company_id", "file_day"),
                      fmt: str = "parquet", files_per_partition: int = 16) -> None:
    """Overwrite only the partitions present in ``df``.

    Rows are clustered by the partition columns plus a spread key before writing, which bounds the
    number of files per partition (``files_per_partition``) without sending a large partition to a
    single task."""
    spread = (F.pmod(F.xxhash64("arquivo", "linha"), F.lit(files_per_partition)) if "arquivo" in df.columns
              else F.lit(0))
    writer = (df.repartition(*[F.col(c) for c in partitions], spread)
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partitions).format(fmt))
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def write_documents(df: DataFrame, path: str, keys: Sequence[str], document: str = "document") -> None:
    """One JSON line per row (``document`` serialised with nulls kept) under ``key=value`` folders."""
    out = df.select(*keys, F.to_json(F.col(document), {"ignoreNullFields": "false"}).alias("value"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys).text(path))
