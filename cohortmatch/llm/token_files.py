"""Token ids of a corpus in compressed files that can be read from many places.

A folder holds two Parquet tables.  ``codes`` has the code length of each id,
from the id's count in the whole corpus.  ``blocks`` has runs of documents in
ascending order of their key; a block can be read without any other, and every
128th id has its bit offset, so reading can also start inside a block.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmatch.llm.huffman import STRIDE, HuffmanCode, code_lengths
from cohortmatch.llm.staging import id_and_text, stage
from cohortmatch.llm.tokens import encoded_texts
from cohortmatch.session import shuffles_freed

BLOCKS = ("part int, block int, start bigint, doc_ids array<bigint>, lengths array<int>, "
          "marks array<bigint>, data binary")


def _encode(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, ids as unsigned 32-bit integers, counts), stored.

    Each task adds a row without ids that holds how often it wrote each id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for rows in encoded_texts(batches, tokenizer, end_id):
            ids = [b for _, b in rows]
            total = _sum(total, np.bincount(np.frombuffer(b"".join(ids), "<u4")))
            yield _rows([k for k, _ in rows], ids, [None] * len(rows))
        yield _rows([None], [None], [total.tobytes()])

    def _rows(*columns: list) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["doc_id", "ids", "counts"])

    return stage(docs.mapInArrow(encode, "doc_id bigint, ids binary, counts binary"), "token-ids", "zstd")


def _sum(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sum of counts by id, of which one may know fewer ids."""
    total = np.zeros(max(len(one), len(other)), np.int64)
    total[:len(one)] += one
    total[:len(other)] += other
    return total


def _count(encoded: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Each id that occurs and its count in the corpus; at most as many as the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for raw in batch.column(0):
                total = _sum(total, np.frombuffer(raw.as_py(), np.int64))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])

    rows = (encoded.where("counts is not null").select("counts").mapInArrow(count, "id bigint, n bigint")
            .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    return rows["id"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text",
                      block_ids: int = 1 << 18) -> None:
    """Encode every whole text, append ``end_id`` and write the files to ``path``.

    A null text is an empty one and has only the end id.  Texts are encoded once;
    rows are then dealt out by ranges of the key, so no task sorts the corpus.
    """
    encoded = _encode(id_and_text(docs, id_col, text_col), tokenizer, end_id)
    found, counts = _count(encoded)
    ids = encoded.where("counts is null").select("doc_id", "ids")
    lengths = code_lengths(counts, max(16, int(len(counts) - 1).bit_length()))
    docs.sparkSession.createDataFrame(
        list(zip(found.tolist(), lengths.tolist())), "id bigint, bits bigint"
    ).coalesce(1).write.parquet(f"{path}/codes")

    # one range of keys for about 32M ids, so that a task's rows don't grow with the corpus
    ranges = 1 + int(counts.sum()) // (1 << 25)
    shares = [i / ranges for i in range(1, ranges)]
    cuts = ids.approxQuantile("doc_id", shares, 0.1 / ranges) if shares else []

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(found, lengths)
        for batch in batches:
            keys = batch.column(0).to_pylist()
            rows = [(len(raw := b.as_py()) // 4, *code.write(np.frombuffer(raw, "<u4")))
                    for b in batch.column(1)]
            part = [0 if k is None else bisect_right(cuts, k) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(keys, pa.int64()),
                 pa.array([n for n, _, _ in rows], pa.int32()),
                 pa.array([m for _, _, m in rows], pa.list_(pa.int64())),
                 pa.array([d for _, d, _ in rows], pa.binary())],
                ["part", "doc_id", "n", "marks", "data"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, start, size, held = 0, 0, 0, []

        def block() -> pa.RecordBatch:
            before = np.cumsum([0] + [8 * len(r["data"]) for r in held])
            marks = [int(b) + m for b, r in zip(before, held) for m in r["marks"]]
            row = [held[0]["part"], number, start, [r["doc_id"] for r in held], [r["n"] for r in held],
                   marks, b"".join(r["data"] for r in held)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()),
                     pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(row, kinds)],
                ["part", "block", "start", "doc_ids", "lengths", "marks", "data"])

        for batch in batches:
            for row in (dict(zip(batch.schema.names, r)) for r in zip(*[c.to_pylist() for c in batch])):
                if held and (size >= block_ids or row["part"] != held[0]["part"]):
                    yield block()
                    same = row["part"] == held[0]["part"]
                    number, start = (number + 1, start + size) if same else (0, 0)
                    size, held = 0, []
                held.append(row)
                size += row["n"]
        if held:
            yield block()

    dealt = (ids.mapInArrow(compress, "part int, doc_id bigint, n int, marks array<bigint>, data binary")
             .repartition("part").sortWithinPartitions("part", "doc_id", "data"))
    with shuffles_freed(docs.sparkSession):
        dealt.mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it, ``ids`` holds unsigned
    little-endian 32-bit integers.
    """
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    found, lengths = codes["id"].to_numpy(np.int64), codes["bits"].to_numpy(np.int64)
    stored = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    size = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)
    before, total = {}, 0  # one entry per range of keys, like a list of the files
    for part, n in sorted(stored.groupBy("part").agg(F.sum(size)).collect()):
        before[part], total = total, total + n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(found, lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                get = {c: batch.column(c)[row] for c in batch.schema.names}
                n = np.array(get["lengths"].as_py(), np.int64)
                read = code.read(get["data"].as_py(), get["marks"].values.to_numpy()).reshape(-1)
                room = -(-n // STRIDE) * STRIDE
                first = np.cumsum(room) - room
                start = before[get["part"].as_py()] + get["start"].as_py() + np.cumsum(n) - n
                yield pa.RecordBatch.from_arrays(
                    [get["doc_ids"].values, pa.array(start), pa.array(n),
                     pa.array([read[a:a + k].tobytes() for a, k in zip(first, n)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return stored.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
