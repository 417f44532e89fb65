"""Lines that repeat across a corpus, word for word or with small edits.

Lines are compared in normal form (lower case, runs of anything but letters and
digits as one blank).  Each line has up to sixteen keys: the smallest hashes among
the stretches of twelve characters that start its words, with all digits as 0.  Lines
with small edits keep most stretches, so they share a key, at about the same place.
Pairs that meet like this are verified by edit distance, digits included, and of every
connected group only the first occurrence stays.
"""

from __future__ import annotations

from functools import partial, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from cohortmatch.llm.components import connected
from cohortmatch.llm.lines import deal_keys, describe_lines, enough_edits, fewest_edits, keys_of_several
from cohortmatch.llm.staging import id_and_text, stage
from cohortmatch.session import stored_result

#: Most ranges that the keys of all lines are cut into, and about how many keys are worth a range.
KEY_RANGES = 4
RANGE_KEYS = 5_000_000
#: About how many keys of a range one task looks at together.
PART_KEYS = 300_000


@F.pandas_udf(BooleanType())
def surely_near(x: pd.Series, y: pd.Series, limit: pd.Series) -> pd.Series:
    """Whether ``limit`` edits are enough; null where only the edit distance can tell."""
    near = pd.Series([None] * len(x), dtype=object)
    for at in range(0, len(x), 1000):
        part = slice(at, at + 1000)
        least = fewest_edits(list(x[part]), list(y[part]))
        for i, (one, other, most, few) in enumerate(zip(x[part], y[part], limit[part], least), at):
            if few > most:
                near[i] = False
            elif enough_edits(one, other, most) <= most:
                near[i] = True
    return near


def may_be_near(one: str, other: str, edit_share: float) -> Column:
    """False only if lines that share a stretch have too many edits before and after it."""
    size, spot = f"{one}_size - {other}_size", f"{one}_spot - {other}_spot"
    edits = F.expr(f"abs({spot}) + abs(({size}) - ({spot}))")
    return edits <= F.floor(F.greatest(f"{one}_size", f"{other}_size") * edit_share)


def near_pairs(pairs: DataFrame, told: DataFrame, edit_share: float) -> DataFrame:
    """Those of the stored ``pairs`` (a, b) of line ids whose edits are within the share of the longer line."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = stage(told.where("line is not null").select("id", "line").join(wanted, "id", "left_semi")
                  .dropDuplicates(["id"]), "line-texts", "zstd")
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("x")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("line").alias("y")), "b"))
    limit = F.floor(F.greatest(F.char_length("x"), F.char_length("y")) * edit_share).cast("int")
    return (both.withColumn("limit", limit).withColumn("near", surely_near("x", "y", "limit"))
            .where(F.coalesce("near", F.expr("levenshtein(x, y, limit) >= 0"))).select("a", "b"))


def lines_that_meet(told: DataFrame, number: int, ranges: int, parts: int) -> DataFrame:
    """(key, id, size, spot) of lines that share a key with another line, for one of the ``ranges`` of keys.

    Most keys stand in one line only.  They are dealt to ``parts`` as packed arrays, since
    a row for each would take far more disk and time.
    """
    dealt = told.where("size(keys) > 0").select("id", "size", "keys", "spots").mapInArrow(
        partial(deal_keys, number=number, ranges=ranges, parts=parts), "part int, data binary")
    return stage(dealt.groupBy("part").applyInArrow(keys_of_several, "key long, id long, size int, spot int"),
                 "lines-met")


def pairs_with_first(met: DataFrame, edit_share: float) -> DataFrame:
    """Pairs (a, b) of each line and the smallest one with the same key."""
    firsts = met.groupBy("key").agg(F.min("id").alias("b"), F.min_by("size", "id").alias("b_size"),
                                    F.min_by("spot", "id").alias("b_spot"))
    one = met.select("key", F.col("id").alias("a"), F.col("size").alias("a_size"), F.col("spot").alias("a_spot"))
    return stage(one.join(firsts, "key").where("a <> b").where(may_be_near("a", "b", edit_share))
                 .select("a", "b").distinct(), "line-pairs")


def pairs_apart(met: DataFrame, labels: DataFrame, edit_share: float) -> DataFrame:
    """Pairs (a, b) of lines with the same key that ``labels`` doesn't connect yet."""
    named = (met.join(labels, met["id"] == labels["node"], "left")
             .select("key", F.col("id").alias("a"), F.col("size").alias("a_size"), F.col("spot").alias("a_spot"),
                     F.coalesce("label", "id").alias("a_label")))
    apart = (named.groupBy("key").agg(F.min("a_label").alias("least"), F.max("a_label").alias("most"))
             .where("least < most").select("key"))
    left = stage(named.join(apart, "key", "left_semi"), "lines-apart")
    other = left.select("key", *(F.col(f"a{c}").alias(f"b{c}") for c in ("", "_size", "_spot", "_label")))
    return stage(left.join(other, "key").where("a_label < b_label").where(may_be_near("a", "b", edit_share))
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "line-pairs")


def all_pairs(parts: list[DataFrame]) -> DataFrame:
    """Every pair of ``parts`` once."""
    return reduce(DataFrame.union, parts).distinct()


def repeated_lines(docs: DataFrame, fuzzy_words: int = 8, edit_share: float = 0.1) -> DataFrame:
    """(doc_id, place) of every line of (doc_id, text) that repeats an earlier one.

    Lines count from 0; the first occurrence is the one with the smallest doc_id,
    then place.  Blank lines never count as repeated; lines of fewer than
    ``fuzzy_words`` words only if their normal forms are equal.
    """
    key_type = docs.schema["doc_id"].dataType.simpleString()
    told = stage(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        partial(describe_lines, fuzzy_words=fuzzy_words),
        f"doc_id {key_type}, place int, id long, size int, line string, keys array<long>, spots array<int>"),
        "lines", "zstd")

    # ranges of keys come one after the other, since all at once would fill the disks
    n_keys = told.agg(F.sum(F.size("spots"))).first()[0] or 0
    ranges = min(KEY_RANGES, 1 + n_keys // RANGE_KEYS)
    parts = 1 + n_keys // ranges // PART_KEYS
    met = [lines_that_meet(told, i, ranges, parts) for i in range(ranges)]

    # first with the smallest line of each key, then those that are still apart
    spark = docs.sparkSession
    with_first = stored_result(
        spark, lambda: all_pairs([pairs_with_first(lines, edit_share) for lines in met]), "line-pairs")
    links = stored_result(spark, lambda: near_pairs(with_first, told, edit_share), "line-links")
    labels = connected(links)
    across = stored_result(
        spark, lambda: all_pairs([pairs_apart(lines, labels, edit_share) for lines in met])
        .join(with_first, ["a", "b"], "left_anti"), "line-pairs")
    labels = connected(near_pairs(across, told, edit_share).union(labels))

    grouped = (told.select("doc_id", "place", "id").join(labels, told["id"] == labels["node"], "left")
               .select("doc_id", "place", F.coalesce("label", "id").alias("label")))
    first = grouped.groupBy("label").agg(F.min(F.struct("doc_id", "place")).alias("kept"),
                                         F.count(F.lit(1)).alias("n")).where("n > 1")
    return (grouped.join(first, "label")
            .where("not (doc_id <=> kept.doc_id and place = kept.place)").select("doc_id", "place"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        **limits: float) -> DataFrame:
    """``docs`` with all columns, their texts without repeated lines, and ``lines_removed``.

    A text keeps its other lines in order.  Null and empty texts stay as they are, and an
    empty table stays empty.  Rows with equal keys lose the lines that repeat in any of
    them.  A column ``lines_removed`` that is already there is replaced.
    """
    docs = docs.drop("lines_removed")
    # names that no column of the documents has
    key, places = (f"{name}{'_' * max(map(len, docs.columns))}" for name in ("key", "places"))
    gone = stored_result(docs.sparkSession, lambda: repeated_lines(id_and_text(docs, id_col, text_col), **limits)
                         .groupBy("doc_id").agg(F.collect_set("place").alias("places")).toDF(key, places), "lines-gone")
    rest = F.filter(F.split(text_col, "\n"), lambda line, at: ~F.array_contains(F.col(places), at))
    return (docs.join(gone, F.col(id_col) == F.col(key), "left")
            .withColumn("lines_removed", F.when(F.col(places).isNull(), 0).otherwise(F.size(places)))
            .withColumn(text_col, F.when(F.col(places).isNull(), F.col(text_col))
                        .otherwise(F.array_join(rest, "\n")))
            .drop(key, places))
