"""Learning which backup jobs are likely to fail.

Each job is labelled by its final state: a job listed several times (for
example once RUNNING, later finished) counts once, with its finished row.
Jobs still in progress or without a state carry no label and are left out.
Features describe the job (vault, resource type, region, hour, weekday,
scheduled or on demand, resource age) and the resource's history: its job
count and failure rate up to the previous day. History comes from daily
aggregates per resource and a running sum over days, so a resource with a
huge job count is reduced to one row per day before any window runs.

Training uses Spark ML (distributed gradient aggregation); the split is by
time, so the model is judged on later jobs than it learned from.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import timeutil
from keelson.operators.backups import ACTIVE_STATES

CATEGORICAL = ["vault", "resource_type", "region"]
NUMERIC = ["hour", "weekday", "on_demand", "resource_age_days", "prior_jobs", "prior_failure_rate"]


def final_jobs(jobs: DataFrame) -> DataFrame:
    """One labelled row per job: its finished listing, label 1 unless it completed."""
    finished = jobs.where(F.col("state").isNotNull() & ~F.upper("state").isin(*ACTIVE_STATES)
                          & F.col("created_at").isNotNull())
    best = finished.groupBy("job_id").agg(F.max(F.struct(
        F.col("completed_at").isNotNull().alias("has_end"), F.col("completed_at"), F.col("state"),
        F.col("vault"), F.col("resource_id"), F.col("resource_type"), F.col("created_at"),
        F.col("request_id"))).alias("j"))
    return best.select("job_id", "j.*").drop("has_end").withColumn(
        "label", F.when(F.upper("state") == "COMPLETED", 0.0).otherwise(1.0))


def job_features(labelled: DataFrame, resources: DataFrame) -> DataFrame:
    """Job, resource and history features for labelled jobs."""
    day = timeutil.utc_date("created_at")
    daily = (labelled.groupBy("resource_id", day.alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("failures")))
    upto = Window.partitionBy("resource_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = daily.select("resource_id", "day", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("prior_jobs"),
                           F.coalesce(F.sum("failures").over(upto), F.lit(0.0)).alias("prior_failures"))
    res = resources.select("resource_id", "region", F.col("created_at").alias("resource_created_at"))
    return (labelled.withColumn("day", day)
            .join(history, ["resource_id", "day"], "left")
            .join(res, "resource_id", "left")
            .select(
                "job_id", "resource_id", "created_at", "label",
                F.coalesce("vault", F.lit("unknown")).alias("vault"),
                F.coalesce("resource_type", F.lit("unknown")).alias("resource_type"),
                F.coalesce("region", F.lit("unknown")).alias("region"),
                F.floor(F.pmod(F.unix_micros("created_at"), F.lit(timeutil.MICROS_PER_DAY))
                        / timeutil.MICROS_PER_HOUR).cast("double").alias("hour"),
                F.dayofweek("day").cast("double").alias("weekday"),
                F.col("request_id").isNotNull().cast("double").alias("on_demand"),
                F.coalesce(timeutil.seconds_between("created_at", "resource_created_at") / 86400.0, F.lit(0.0))
                .alias("resource_age_days"),
                F.coalesce("prior_jobs", F.lit(0)).cast("double").alias("prior_jobs"),
                F.when(F.col("prior_jobs") > 0, F.col("prior_failures") / F.col("prior_jobs"))
                .otherwise(F.lit(0.0)).alias("prior_failure_rate")))


def pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                        handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                            standardization=True)
    return Pipeline(stages=[*idx, enc, assemble, lr])


def time_split(features: DataFrame, train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Earlier jobs for training, later ones held out (cut at an approximate time quantile)."""
    cut = features.select(F.unix_micros("created_at").alias("t")).approxQuantile("t", [train_share], 0.001)[0]
    t = F.unix_micros("created_at")
    return features.where(t <= F.lit(int(cut))), features.where(t > F.lit(int(cut)))


def train(features: DataFrame) -> PipelineModel:
    return pipeline().fit(features)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Failure probability and predicted label for each job."""
    out = model.transform(features)
    return out.select("job_id", "resource_id", "vault", "resource_type", "created_at", "label",
                      vector_to_array("probability")[1].alias("failure_probability"),
                      F.col("prediction"))


def area_under_roc(scored: DataFrame, bins: int = 10_000) -> float | None:
    """Area under the ROC curve from binned scores, or None when only one class is present.

    Positives and negatives are counted per score bin by a grouped
    aggregation (at most ``bins`` rows reach the driver); each positive
    scores against the negatives in lower bins, half for those in its own
    bin. The bin width bounds the error to ties within 1/``bins``.
    """
    b = F.least(F.floor(F.col("failure_probability") * bins), F.lit(bins - 1)).cast("int")
    counts = (scored.where(F.col("failure_probability").isNotNull())
              .groupBy(b.alias("bin"))
              .agg(F.sum("label").alias("pos"), (F.count(F.lit(1)) - F.sum("label")).alias("neg"))
              .orderBy("bin").collect())
    positives = sum(r.pos for r in counts)
    negatives = sum(r.neg for r in counts)
    if positives == 0 or negatives == 0:
        return None
    below = 0.0
    wins = 0.0
    for r in counts:
        wins += r.pos * (below + 0.5 * r.neg)
        below += r.neg
    return wins / (positives * negatives)
