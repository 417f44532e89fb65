"""Incremental jobs over the arriving cohort extract and score writes.

Every job reads its source with Structured Streaming, keeps progress in a
checkpoint folder and writes each micro-batch idempotently, so a restart with
the same checkpoint neither loses nor doubles rows:

* ``upsert_stream``: each batch is merged into a keyed current-state table;
  the merge keeps the latest version per key, so replays are harmless.
* ``arm_count_deltas``: a keyed table remembers each subject's current day
  and arm; a restated row counts -1 for the old (day, arm) and +1 for the new
  one.  Deltas are written once per batch id, before the table takes the batch,
  and the counts are their sum.
* ``dedupe_stream``: streaming de-duplication on (run_id, enrolid) into an
  append-only file sink with exactly-once commits.
* ``volume_stream``: running counts per study and extraction month; no
  watermark, so late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmatch.functions import columns as C
from cohortmatch.operators import cohort as cohort_ops
from cohortmatch.sources import catalog


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder or glob as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def upsert_stream(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str,
                  key=cohort_ops.SUBJECT_KEY, order_col: str = "extracted_at") -> DataFrame:
    """Keep a keyed table holding the latest version of every key; returns the table."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        catalog.upsert_latest(spark, batch, table_path, key=key, order_col=order_col)

    _run(stream.writeStream.foreachBatch(merge), checkpoint)
    return catalog.read_upserted(spark, table_path)


DELTA_SCHEMA = T.StructType([
    T.StructField("study", T.StringType()), T.StructField("yr", T.IntegerType()),
    T.StructField("index_day", T.DateType()), T.StructField("arm", T.StringType()),
    T.StructField("delta", T.LongType())])


def arm_deltas(batch: DataFrame, before: DataFrame | None) -> DataFrame:
    """What ``batch`` changes in the counts of each day and arm, given the subjects known ``before``.

    A subject whose row is newer than the known one leaves its old day and arm and
    enters the new ones.  Both inputs have the subject's key, extracted_at, index_day and arm.
    """
    rows = batch.withColumn("known_at", F.lit(None).cast("timestamp_ntz"))
    if before is not None:
        rows = rows.unionByName(before.withColumn("known_at", F.col("extracted_at")))
    moves = rows.groupBy(*cohort_ops.SUBJECT_KEY).agg(
        F.max("extracted_at").alias("now_at"), F.max("known_at").alias("was_at"),
        *[F.max_by(c, at).alias(f"{when}_{c}") for when, at in (("now", "extracted_at"), ("was", "known_at"))
          for c in ("index_day", "arm")]).where("was_at is null or now_at > was_at")
    step = F.explode(F.array(*[
        F.struct(F.col(f"{when}_index_day").alias("index_day"), F.col(f"{when}_arm").alias("arm"),
                 F.lit(n).cast("bigint").alias("delta")) for when, n in (("now", 1), ("was", -1))]))
    return (moves.select("study", "yr", step.alias("step")).select("study", "yr", "step.*")
            .where(F.col("arm").isNotNull()).groupBy("study", "yr", "index_day", "arm")
            .agg(F.sum("delta").alias("delta")).where("delta <> 0"))


def arm_count_deltas(spark: SparkSession, stream: DataFrame, delta_path: str,
                     checkpoint: str) -> DataFrame:
    """Write per-batch count deltas of the current cohort; returns all deltas written.

    The subjects' current days and arms are a keyed table beside the deltas.  Arms are
    numbers there, since Spark sorts all rows to find the latest text of each group.
    """
    arm = C.arm_value("vax")
    tagged = stream.select(
        "study", "yr", "enrolid", "extracted_at",
        C.index_day("index_dt").alias("index_day"),
        F.when(F.coalesce(arm == C.TREATED, F.lit(False)), 0)
        .when(F.coalesce(arm == C.CONTROL, F.lit(False)), 1).otherwise(2).alias("arm"))
    named = F.get(F.array(*map(F.lit, ("treated", "control", "other"))), "arm")
    subjects = f"{delta_path.rstrip('/')}-subjects"

    def write(batch: DataFrame, batch_id: int) -> None:
        # deltas come before the merge, so a batch that has them may find its own rows in the table
        if not catalog.path_exists(spark, f"{delta_path}/finished/batch={batch_id}"):
            before = (catalog.read_upserted(spark, subjects)
                      if catalog.path_exists(spark, f"{subjects}/versions") else None)
            arm_deltas(batch, before).withColumn("arm", named).write.mode("overwrite").parquet(f"{delta_path}/rows/batch={batch_id}")
            spark.range(1).write.mode("overwrite").parquet(f"{delta_path}/finished/batch={batch_id}")
        catalog.upsert_latest(spark, batch, subjects, key=cohort_ops.SUBJECT_KEY, order_col="extracted_at")

    _run(tagged.writeStream.foreachBatch(write), checkpoint)
    if not catalog.path_exists(spark, f"{delta_path}/rows"):
        return spark.createDataFrame([], DELTA_SCHEMA)
    return spark.read.schema(DELTA_SCHEMA).parquet(f"{delta_path}/rows").select(*DELTA_SCHEMA.names)


def counts_from_deltas(deltas: DataFrame) -> DataFrame:
    """Treated, control and other counts per day; days with no current row are dropped."""
    def n(arm: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("arm") == arm, F.col("delta"))), F.lit(0)) \
            .cast("bigint")
    out = deltas.groupBy("study", "yr", "index_day").agg(
        n("treated").alias("n_treated"), n("control").alias("n_control"),
        n("other").alias("n_other"))
    return out.where(F.col("n_treated") + F.col("n_control") + F.col("n_other") > 0)


def dedupe_stream(spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str,
                  key=("run_id", "enrolid")) -> DataFrame:
    """Write each key once to an append-only Parquet sink; returns the sink's rows."""
    deduped = stream.dropDuplicates(list(key))
    _run(deduped.writeStream.format("parquet").option("path", out_path).outputMode("append"),
         checkpoint)
    return spark.read.schema(stream.schema).parquet(out_path)


def volume_stream(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str,
                  late_days: int = 90) -> DataFrame:
    """Rows per study and extraction month, and rows extracted late; returns the table."""
    day = C.index_day("index_dt")
    limit = F.date_add(day, late_days).cast("timestamp_ntz")
    late = F.coalesce(F.col("extracted_at") > limit, F.lit(False))
    counts = stream.groupBy("study", F.trunc("extracted_at", "month").cast("date").alias("month")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
             F.count_if(late).cast("bigint").alias("n_late"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return spark.read.parquet(table_path)
