"""Weighted shards by rendezvous hashing of stable record keys.

Every record draws one score per shard from a hash of its key and the shard's
number, scaled by the shard's weight, and goes to the highest.  The key and the
shards decide alone: neither the other records nor their order matter, and a
further shard only takes records into itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmatch.llm.numbering import number_rows
from cohortmatch.llm.staging import id_and_text
from cohortmatch.session import new_work_dir


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of ``key``, from 0; shard ``i`` draws a share ``weights[i]`` of all keys.

    A null key is a key like any other.  Shards of weight 0 get nothing.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
            uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))
            draws.append(F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("score"),
                                  F.lit(shard).alias("shard")))
    best = draws[0] if len(draws) == 1 else F.greatest(*draws)
    return best["shard"]


def write_shards(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id",
                 text_col: str = "text", piece_bytes: int = 32 << 20) -> DataFrame:
    """Write documents as one folder per shard and return the table as stored.

    Columns: doc_id, text, slot (the record's place in its shard, from 0 without
    gaps) and shard.  A shard is written in pieces of about ``piece_bytes`` of
    text, so neither a file nor a task grows with the shard.  A null text is
    stored as an empty one, other columns are left out, and an empty table gives
    an empty result.
    """
    rows = id_and_text(docs, id_col, text_col)
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = 1 + total // (piece_bytes * len(weights))
    sharded = rows.withColumn("shard", rendezvous_shard(F.col("doc_id"), weights))
    placed = number_rows(sharded, "shard", ["doc_id"], "slot", pieces)
    path = f"{new_work_dir(docs.sparkSession, 'shards')}/table"
    (placed.select("doc_id", "text", "slot", "shard")
     .write.partitionBy("shard").parquet(path))
    schema = "doc_id {}, text string, slot bigint, shard int".format(
        rows.schema["doc_id"].dataType.simpleString())
    return docs.sparkSession.read.schema(schema).parquet(path)
