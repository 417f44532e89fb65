"""Packing token sequences of a fixed length from documents of any length.

Documents are cut into pieces of at most one sequence.  Only the number of
pieces of each length matters for the plan: lengths are placed longest first,
many equal pieces at once, into the emptiest packs that have room.  The plan is a
table of packing patterns whose size depends on the sequence length alone, and
pieces find their place in it by their rank among pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmatch.llm.numbering import number_rows
from cohortmatch.llm.staging import id_and_text, stage
from cohortmatch.llm.tokens import encoded_texts

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
          "ids_crc32 bigint")
PLACES = "length bigint, from_rank bigint, to_rank bigint, first_sequence bigint, offset bigint"


def pack_histogram(counts: Mapping[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, with how often each is used, for ``counts`` pieces per length.

    Shortest pack first: every length, from the longest down, goes into the
    emptiest packs so far if it fits there, else into new ones.
    """
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # by free places
    for length in sorted(counts, reverse=True):
        left = counts[length]
        if not 0 < length <= size:
            raise ValueError(f"a piece of {length} ids doesn't fit into {size}")
        while left:
            room = max(packs, default=0)
            if room >= length:
                pattern, times = packs[room].pop()
                if not packs[room]:
                    del packs[room]
                fit = 1
            else:
                pattern, times, room, fit = (), left, size, size // length
            fit = min(fit, left)
            used = min(times, left // fit)
            left -= used * fit
            packs.setdefault(room - fit * length, []).append((pattern + (length,) * fit, used))
            if pattern and times > used:
                packs.setdefault(room, []).append((pattern, times - used))
    return [pack for free in sorted(packs) for pack in packs[free]]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each length go where: rows of ``PLACES``.

    A piece of rank r with from_rank <= r < to_rank lies at ``offset`` in the
    sequence first_sequence + r - from_rank.
    """
    rows, placed, first = [], {}, 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rank = placed.get(length, 0)
            rows.append((length, rank, rank + times, first, offset))
            placed[length] = rank + times
            offset += length
        first += times
    return rows


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut them into pieces of at most ``size`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in encoded_texts(batches, tokenizer, end_id):
            rows = []
            for key, ids in encoded:
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at:at + 4 * size]
                    rows.append((key, at // 4, len(piece) // 4, len(ids) // 4, piece, crc32(piece)))
            kinds = [pa.int64()] * 4 + [pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                ["doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32"])

    return stage(docs.mapInArrow(cut, PIECES), "token-pieces", "zstd")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: the columns of ``PIECES``, sequence_id and offset.

    A null text is an empty one and gives a piece with only ``end_id``; repeated
    documents are packed each time.  Sequences count from 0 and are filled from
    offset 0 without gaps.  ``ids`` holds unsigned little-endian 32-bit integers;
    if it isn't selected, it is neither read nor shuffled.
    """
    pieces = cut_documents(id_and_text(docs, id_col, text_col), tokenizer, end_id, size)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(places(pack_histogram(histogram, size)), PLACES)
    parts = 1 + sum(histogram.values()) // 500_000
    ranked = number_rows(pieces, "length", ["doc_id", "start", "ids_crc32"], "rank", parts)
    # the plan has a few rows per possible length, whatever the corpus
    return (ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")),
                        (F.col("length") == F.col("_length")) & (F.col("rank") >= F.col("from_rank"))
                        & (F.col("rank") < F.col("to_rank")))
            .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("from_rank"))
            .select(*pieces.columns, "sequence_id", "offset"))


def join_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids): whole sequences from the pieces of ``pack_documents``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), parts.alias("parts"))
            .select("sequence_id", "length", F.aggregate(
                "parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids")))
