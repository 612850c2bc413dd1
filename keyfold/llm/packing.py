"""Pack tokenized documents into power-of-two sequences that never cross documents.

Each document's token count is split into binary parts (7000 = 4096 + 2048 + 512
+ 256 + 64 + 16 + 8), and every part is a sequence of its own.  Equal lengths
form a bucket, so a training step that draws from one bucket needs no padding
and no attention mask between documents.  Nothing is shuffled: a sequence needs
only its own document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.config import ship_package
from keyfold.llm.encoding import encoder
from keyfold.llm.textops import by_bytes, release_memory
from keyfold.sources.feeds import table_path

MAX_TOKENS = 4096
END_ID = 2


def binary_parts(n: int, longest: int = MAX_TOKENS) -> list[int]:
    """Powers of two, largest first and at most ``longest`` (itself one), that add up to n."""
    full, rest = divmod(n, longest)
    return [longest] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_tokens: int = MAX_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per sequence: the document's id, ``start`` (tokens before it in the document),
    ``length`` (a power of two, the bucket), ``doc_tokens``, ``ids`` (little-endian 32-bit ids)
    and ``sequence_id`` (unique in the result).

    A document's ids are its whole text's, closed by ``end_id``.  Null and empty texts
    give the single id ``end_id``.  Repeated rows are packed once each; other columns of
    the input are ignored.  Write the result with ``partitionBy("length")`` to keep
    the buckets apart.
    """
    if max_tokens & (max_tokens - 1) or max_tokens < 1:
        raise ValueError("max_tokens must be a power of two")
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(tokenizer_file)
        for batch in by_bytes(batches, "text", 1 << 20):
            owner, start, length, total, ids = [], [], [], [], []
            for row, coded in enumerate(tokenizer.encode(batch.column(1))):
                coded += end
                n, at = len(coded) // 4, 0
                for size in binary_parts(n, max_tokens):
                    owner.append(row)
                    start.append(at)
                    length.append(size)
                    total.append(n)
                    ids.append(coded[4 * at : 4 * (at + size)])
                    at += size
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(start, pa.int64())]
                + [pa.array(length, pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )
        tokenizer.forget_rare()
        release_memory()

    packed = rows.mapInArrow(pack, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary")
    return packed.withColumn("sequence_id", F.monotonically_increasing_id())


def crc32_of(ids: Column) -> Column:
    return F.crc32(ids).cast("long")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each part of every document's tokens went, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(table_path(data_dir, "documents")), path)
    return packed.select(
        "doc_id",
        "start",
        "length",
        crc32_of(F.col("ids")).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )
