"""Toxic and low-quality documents, from their words and from where they come.

A logistic regression on labelled documents gives each text its own evidence.  The
share of bad documents of a host, and of each path below it, is estimated from all
documents: sparse hosts shrink toward the share of the whole corpus and sparse
paths toward their host's.  That share then takes the place of the corpus-wide
prior in a document's odds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmatch.llm.staging import stage


def marks(text: Column) -> Column:
    """A text's distinct words in lower case, and what its characters look like.

    Shares of capitals, of symbols and of bars are marks too, rounded so that
    alike texts get the same ones.
    """
    words = F.array_distinct(F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")), " "))
    size = F.char_length(text) + 1

    def share(name: str, pattern: str, steps: int) -> Column:
        part = F.floor(F.regexp_count(text, F.lit(pattern)) * steps / size)
        return F.concat(F.lit(f"{name}="), F.least(part, F.lit(9)).cast("string"))

    return F.concat(words, F.array(share("capitals", "[A-Z]", 10), share("symbols", "[#*$%&!|<>]", 50),
                                   share("bars", r"\|", 100), share("digits", "[0-9]", 20)))


def with_features(docs: DataFrame) -> DataFrame:
    hashed = HashingTF(inputCol="_marks", outputCol="features", numFeatures=1 << 16, binary=True)
    return hashed.transform(docs.withColumn("_marks", marks(F.col("text")))).drop("_marks", "text")


def fit(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = 20_000) -> LogisticRegressionModel:
    """Fit ``label`` (0 or 1) on at most ``max_rows`` labelled documents, drawn by a hash of their key.

    The penalty keeps the few words that tell the classes apart.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("double").alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = stage(with_features(docs.join(drawn, "doc_id")), "labelled")
    return LogisticRegression(elasticNetParam=1.0, regParam=0.0003, maxIter=60,
                              standardization=False).fit(rows)


def log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def shrunk(scores: DataFrame, group: Sequence[str], prior: DataFrame, score: str, name: str) -> DataFrame:
    """(group, name): each group's mean of ``score``, drawn toward ``prior`` (by its other columns).

    The prior counts as many documents as make the spread within groups explain
    what small groups differ by (the moment estimate of empirical Bayes).
    """
    groups = scores.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.avg(score).alias("_mean"),
                                        F.coalesce(F.var_pop(score), F.lit(0.0)).alias("_within"))
    within = F.sum(F.col("_within") * F.col("_n")) / F.sum("_n")
    between = F.sum(F.col("_n") * F.col("_mean") * F.col("_mean")) / F.sum("_n") - F.pow(
        F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n"), 2) - F.count(F.lit(1)) * within / F.sum("_n")
    row = groups.agg((within / F.greatest(between, F.lit(1e-6))).alias("k")).first()
    strength = F.lit(float(row["k"] or 0) + 1)
    joined = groups.join(prior, [c for c in prior.columns if c != "_prior"])
    return joined.select(*group, ((F.col("_n") * F.col("_mean") + strength * F.col("_prior"))
                                  / (F.col("_n") + strength)).alias(name))


def rate_sites(docs: DataFrame, labels: DataFrame, host: Column, path: Column,
               max_rows: int = 20_000, max_toxic: float = 0.3,
               max_low_quality: float = 0.5) -> DataFrame:
    """(doc_id, toxic, low_quality, kept) for every row of ``docs`` (doc_id, text, ...).

    ``labels`` has quality (1: good) and toxic (1: toxic) of some documents.  Both
    scores are probabilities; a document is kept if neither reaches its limit.  Null
    texts are empty, null hosts and paths are sites of their own.
    """
    known = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                        F.coalesce(path.cast("string"), F.lit("")).alias("path"))
    told = labels.select("doc_id", "toxic", (1 - F.col("quality")).alias("low_quality"))
    scored = with_features(known)
    for name in ("toxic", "low_quality"):
        model = fit(known.select("doc_id", "text"), told, name, max_rows)
        model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_p")
        scored = model.transform(scored).withColumn(name, vector_to_array("_p")[1]).drop("_p")
    scored = stage(scored.drop("features"), "document-scores")
    for name in ("toxic", "low_quality"):
        overall = float(scored.agg(F.avg(name)).first()[0] or 0.5)
        hosts = scored.select("host", F.lit(overall).alias("_prior")).distinct()
        hosts = shrunk(scored, ["host"], hosts, name, "_prior")
        sites = shrunk(scored, ["host", "path"], hosts, name, "_site")
        odds = log_odds(F.col(name)) - log_odds(F.lit(overall)) + log_odds(F.col("_site"))
        scored = scored.join(sites, ["host", "path"]).withColumn(name, 1 / (1 + F.exp(-odds))).drop("_site")
    return scored.select("doc_id", "toxic", "low_quality",
                         ((F.col("toxic") < max_toxic)
                          & (F.col("low_quality") < max_low_quality)).alias("kept"))
