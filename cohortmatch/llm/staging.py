"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmatch.session import stored


def stage(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read from there.

    Later steps then neither recompute the rows nor depend on the executors
    that made them.
    """
    return stored(df, purpose, compression)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the key and the text, a null text read as empty; other columns can't clash."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
