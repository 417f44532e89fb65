"""Census-style comma-separated lines: parsing, quarantine and the stand-in cohort.

The stand-in source is a headerless file whose 15 fields are separated by a
comma and a blank, so text fields keep a leading blank.  Lines are parsed with
an explicit schema (no inference); a line that does not have exactly 15
fields, or whose integer fields do not parse, is quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmatch.functions import columns as C

#: Field names in file order, under the study's names.
FIELDS = ("agegrp", "cost_lvl", "age", "comor", "education_num", "prev_use", "medication_use",
          "conco_vax", "race", "sex", "nb_inpat", "nb_outpt_er", "index_dt", "region", "vax")
#: Fields holding base-10 integers (the rest are text).
INTEGER_FIELDS = ("agegrp", "age", "education_num", "nb_inpat", "nb_outpt_er", "index_dt")
#: Class text that becomes label 1, and the other class.
EVENT_CLASS = " <=50K"
OTHER_CLASS = " >50K"
#: Share of lines whose class is flipped.
FLIP_SHARE = 0.10


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as (line_no, line); numbering follows the file order."""
    raw = spark.read.text(path).withColumnRenamed("value", "line")
    return raw.select((F.monotonically_increasing_id() + 1).alias("line_no"), "line")


def _is_int64(field: Column) -> Column:
    """Base-10 integer text (optional sign, surrounding blanks) that fits in 64 bits."""
    t = F.trim(field)
    return F.coalesce(t.rlike(r"^[+-]?[0-9]+$") & t.try_cast("bigint").isNotNull(), F.lit(False))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split lines into fields and tag each with a rejection reason or null.

    One trailing carriage return is removed before splitting on ','.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = F.split(text, ",", -1)
    out = lines.select("line_no", "line", parts.alias("_f"))
    ok_ints = None
    for name in INTEGER_FIELDS:
        pos = FIELDS.index(name)
        term = _is_int64(F.col("_f")[pos])
        ok_ints = term if ok_ints is None else ok_ints & term
    reason = (F.when(F.length(text) == 0, F.lit("empty_line"))
              .when(F.size("_f") != len(FIELDS), F.lit("field_count"))
              .when(~ok_ints, F.lit("not_integer"))
              .otherwise(F.lit(None).cast("string")))
    return out.withColumn("reason", reason)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of accepted lines: integers as bigint, text kept exactly."""
    good = parsed.where(F.col("reason").isNull())
    cols = []
    for i, name in enumerate(FIELDS):
        v = F.col("_f")[i]
        cols.append((F.trim(v).cast("bigint") if name in INTEGER_FIELDS else v).alias(name))
    return good.select("line_no", *cols)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def flip_labels(rows: DataFrame, class_col: str = "vax", seed: int = C.SEED,
                share: float = FLIP_SHARE) -> DataFrame:
    """Flip the class on a seeded share of lines, reproducibly by line number."""
    u = C.seeded_uniform("line_no", seed=seed)
    flipped = u >= F.lit(1.0 - share)
    cls = F.col(class_col)
    noisy = F.when(flipped, F.when(cls == F.lit(EVENT_CLASS), F.lit(OTHER_CLASS))
                   .otherwise(F.lit(EVENT_CLASS))).otherwise(cls)
    return rows.withColumn("flipped", flipped).withColumn("noisy_class", noisy).withColumn(
        "label", (F.col("noisy_class") == F.lit(EVENT_CLASS)).cast("int"))


def standin_cohort(accepted: DataFrame) -> DataFrame:
    """Stand-in cohort: age bands, a seeded 10% label flip, a 1/0 label, complete rows."""
    banded = accepted.drop("education_num").withColumn("agegrp", C.band("agegrp"))
    noisy = flip_labels(banded, "vax").withColumn("vax", F.col("label"))
    out = noisy.select("line_no", "agegrp", "cost_lvl", "age", "comor", "prev_use",
                       "medication_use", "conco_vax", "race", "sex", "nb_inpat", "nb_outpt_er",
                       "index_dt", "region", "vax")
    return out.dropna(how="any")
