"""Token ids as Parquet list columns, in document order, for selective reads.

Files hold ``doc_id``, ``n_tokens``, ``part`` and the ``ids`` list.  Ids are
dictionary encoded (two bytes or less each for vocabularies up to 65,536),
the sorted integer columns delta encoded.  Small row groups and pages, with
page indexes, let a reader fetch the metadata without the ids, or the ids of
a few documents without the rest of a file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstar.llm.order import running_total
from tagstar.llm.tokens import TEXTS_AT_ONCE, encoder
from tagstar.session import cut_lineage

COLUMNS = "doc_id long, n_tokens long, ids array<int>"
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1000


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", row_group_bytes: int = ROW_GROUP_BYTES,
                      page_rows: int = PAGE_ROWS) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` in ascending id order.

    Null texts count as empty.  Rows without an id come first, repeated ids
    stay neighbours.  An empty table writes files without rows.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = [i + end for i in encoder(tokenizer_file).encode(texts)]
                sizes = np.array([len(i) // 4 for i in ids], np.int64)
                values = np.frombuffer(b"".join(ids), "<i4")
                lists = pa.ListArray.from_arrays(np.append(0, sizes.cumsum()).astype(np.int32), values)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), lists],
                                                 names=["doc_id", "n_tokens", "ids"])

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, COLUMNS)
     .withColumn("part", F.spark_partition_id())
     .write.option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "true").option("parquet.enable.dictionary#doc_id", "false")
     .option("parquet.enable.dictionary#n_tokens", "false").option("parquet.block.size", str(row_group_bytes))
     .option("parquet.page.row.count.limit", str(page_rows)).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids, part`` of every document; select or filter to read only what is needed."""
    return spark.read.schema(f"{COLUMNS}, part int").parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` from the files at ``path``.

    ``start`` counts the ids of all documents before this one, ``n_tokens``
    and the checksum (unsigned CRC-32 of the ids as little-endian 32-bit
    integers) come from the ids read back.
    """

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = lists.offsets.to_numpy().astype(np.int64)
            ids = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("doc_id"), pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                names=["part", "doc_id", "n_tokens", "ids_crc32"])

    read = cut_lineage(read_tokens(spark, path).select("part", "doc_id", "ids").mapInArrow(
        checksum, "part int, doc_id long, n_tokens long, ids_crc32 long")).withColumn("_all", F.lit(0))
    return (running_total(read, "_all", "part", ["doc_id", "n_tokens", "ids_crc32"], F.col("n_tokens"), "start")
            .select("doc_id", "start", "n_tokens", "ids_crc32"))
