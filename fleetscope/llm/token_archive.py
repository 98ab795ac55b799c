"""An archive of token ids on any storage Spark writes to, entropy-coded and readable in parallel."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm import ans, tokens
from fleetscope.llm.storage import written

#: Tokens after which a group of blocks, with a frequency table of its own, is closed.
GROUP_TOKENS = 1 << 22


def write_archive(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of every text, each closed by ``end_id``, to ``path`` in ascending doc_id order.

    ``docs`` has doc_id and text; other columns are not used.  Null and empty texts have the end id
    alone.  A repeated doc_id is written as often as it occurs.  Documents are partitioned by range of
    doc_id; each task streams its range into groups of about ``GROUP_TOKENS``, one file each, so memory
    does not grow with the range.  A very long text lies whole in one group.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(tokenizer_path).encode
        doc_ids, lengths, parts, n = [], [], [], 0

        def closed():
            ids = np.frombuffer(b"".join(parts), "<u4")
            return pa.record_batch({"data": pa.array([ans.encode_group(doc_ids, lengths, ids)], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                parts.append(encode(text.as_py()) + end)
                doc_ids.append(doc_id)
                lengths.append(len(parts[-1]) // 4)
                n += lengths[-1]
                if n >= GROUP_TOKENS:
                    yield closed()
                    doc_ids, lengths, parts, n = [], [], [], 0
        if doc_ids:
            yield closed()

    ranged = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The text writer puts a value's bytes into the file as they are, and the separator after them.
    (ranged.mapInArrow(groups, "data binary").select(F.col("data").cast("string"))
     .write.option("lineSep", "\n").option("maxRecordsPerFile", 1).text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Per document of an archive: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    Every file is decoded and its checksums are verified; a damaged file raises an error.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                rows, start = [], 0
                for doc_id, ids in ans.decode_group(content.as_py()[:-1]):
                    rows.append((path, doc_id, start, len(ids), zlib.crc32(ids.astype("<u4", copy=False))))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.string(), *[pa.int64()] * 4), strict=True)],
                    names=["file", "doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(documents, "file string, doc_id long, start long, n_tokens long, ids_crc32 long")


def with_global_start(documents: DataFrame) -> DataFrame:
    """``start`` counted over the whole archive instead of within each file."""
    documents = written(documents, "places")  # used twice, but the archive is decoded once
    files = documents.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    earlier = Window.orderBy("first", "last", "file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return documents.join(before, "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
