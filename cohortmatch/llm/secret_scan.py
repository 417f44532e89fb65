"""Secret scans that look at every text once per version of a rule.

Texts are addressed by their content.  A ledger keeps, for each content address,
which rule versions have read it and what they found, so a later scan reads only
contents or rule versions that are new and joins all findings back to every
path or version that holds the content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmatch.llm.staging import id_and_text, stage


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost, non-overlapping matches of ``pattern``.

    A match counts if its ``group`` (0: all of it) has ``min_length`` characters;
    one that fails is dropped and its text is not searched again.  Change
    ``version`` with the pattern, so that known texts are scanned anew.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                        r"""([A-Za-z0-9+/_.=-]+)""", group=2, min_length=8)
#: Greedy runs that are too short hold no longer match, so the length can stand in the pattern.
ACCESS = Rule("access", r"AKIA[A-Z0-9]{12,}")
HEX = Rule("hex", r"[0-9a-f]{32,}")
BASE_RULES = (ASSIGN, ACCESS, HEX)


#: A finding: code points from ``start`` to before ``stop``.
SPANS = "array<struct<start:int,kind:string,stop:int>>"


def spans(text: Column, rule: Rule) -> Column:
    """The rule's matches in ``text``, in order.

    The text is split at its matches, so the lengths of what lies before a match
    add up to the match's start.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("match"))
    nothing = F.array().cast(SPANS)

    def step(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.char_length(piece["gap"])
        stop = start + F.coalesce(F.char_length(piece["match"]), F.lit(0))
        counted = F.regexp_extract(piece["match"], rule.pattern, rule.group)
        long_enough = F.coalesce(F.char_length(counted) >= rule.min_length, F.lit(False))
        span = F.struct(start.alias("start"), F.lit(rule.kind).alias("kind"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.when(
            long_enough, F.concat(so_far["out"], F.array(span))).otherwise(so_far["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), nothing.alias("out"))
    return F.when(F.size(found) > 0, F.aggregate(pieces, start, step)["out"]).otherwise(nothing)


def addressed(versions: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, blob, text): every version with the content address of its text."""
    return id_and_text(versions, id_col, text_col).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("blob"), "text")


def scan_unseen(versions: DataFrame, rules: Sequence[Rule], ledger: DataFrame | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan what no ledger row covers and return the new ledger rows, stored.

    Columns: blob, rules (keys of the rule versions that read it now) and spans.
    Equal texts are read once.  Append the rows to the ledger to keep them; with
    nothing new the result is empty.
    """
    blobs = addressed(versions, id_col, text_col).drop("doc_id")
    keys = F.array(*[F.lit(r.key) for r in rules])
    if ledger is None:
        blobs = blobs.withColumn("todo", keys)
    else:
        known = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("known"))
        blobs = (blobs.join(known, "blob", "left")
                 .withColumn("todo", F.array_except(keys, F.coalesce(
                     "known", F.array().cast("array<string>")))).drop("known")
                 .where(F.size("todo") > 0))
    once = blobs.groupBy("blob").agg(F.any_value("text").alias("text"),
                                     F.any_value("todo").alias("rules"))
    found = [F.when(F.array_contains("rules", r.key), spans(F.col("text"), r))
             .otherwise(F.array().cast(SPANS)) for r in rules]
    return stage(once.select("blob", "rules", F.concat(*found).alias("spans")), "secret-ledger")


def findings(versions: DataFrame, rules: Sequence[Rule], ledger: DataFrame,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for every version: what the ledger holds of its text under ``rules``.

    Spans are ordered by start, then by the order of ``rules``.  A null text is
    an empty one, and repeated rows each get their findings.  Only contents with
    findings take part in the join; a content that very many versions share is
    split over tasks by adaptive execution.
    """
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    keys = F.array(*[F.lit(r.key) for r in rules])
    hits = (ledger.where((F.size("spans") > 0) & F.arrays_overlap("rules", keys))
            .groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    ranked = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"], F.array_position(kinds, s["kind"]).alias("rank"), s["kind"], s["stop"])))
    hits = hits.select("blob", F.filter(ranked, lambda s: s["rank"] > 0).alias("spans"))
    return (addressed(versions, id_col, text_col).drop("text").join(hits, "blob", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(
                "array<struct<start:int,rank:bigint,kind:string,stop:int>>")).alias("spans")))
