"""An unsupervised anomaly model over multivariate server samples.

Readings are standardized, clustered with k-means, and each sample scored
by its squared distance to its cluster's centre.  The alarm threshold is a
high quantile of the training scores, so roughly that share of normal
behaviour stays quiet.  Training and scoring are Spark ML jobs: the fit is
distributed, and the centres (k x features numbers) are the only state the
scoring step needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.functions.common import ts
from halyard.plans.telemetry import stored_samples
from halyard.sources.tables import estate

FEATURES = ("cpu_utilization_percent", "memory_utilization_percent", "disk_utilization_percent",
            "disk_latency_ms", "network_latency_ms", "packet_loss_percent", "temperature_celsius",
            "error_rate_per_minute")
DEFAULT_SPLIT = "2026-06-24 00:00:00"


@dataclass
class AnomalyModel:
    pipeline: PipelineModel
    threshold: float
    features: tuple[str, ...]


def _with_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    centers = model.stages[-1].clusterCenters()
    table = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    centre = F.element_at(table, F.col("cluster") + 1)
    diff = F.zip_with(vector_to_array("scaled"), centre, lambda a, b: (a - b) * (a - b))
    return scored.withColumn("score", F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)).drop(
        "raw", "scaled")


def train(samples: DataFrame, features=FEATURES, k: int = 8, quantile: float = 0.995,
          seed: int = 7) -> AnomalyModel:
    """Fit scaler and k-means on ``samples``; the threshold is the ``quantile`` of training scores."""
    complete = samples.dropna(subset=list(features))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
        KMeans(featuresCol="scaled", predictionCol="cluster", k=k, seed=seed, maxIter=30),
    ]).fit(complete)
    threshold = _with_scores(pipeline, complete).approxQuantile("score", [quantile], 0.001)[0]
    return AnomalyModel(pipeline, float(threshold), tuple(features))


def score(model: AnomalyModel, samples: DataFrame) -> DataFrame:
    """Samples with ``cluster``, ``score``, the model's ``threshold`` and ``is_anomaly``."""
    complete = samples.dropna(subset=list(model.features))
    return (_with_scores(model.pipeline, complete)
            .withColumn("threshold", F.lit(model.threshold))
            .withColumn("is_anomaly", F.col("score") > F.col("threshold")))


def learned_anomaly_model(spark: SparkSession, root, split=DEFAULT_SPLIT, k: int = 8) -> DataFrame:
    """Train on stored samples observed before ``split``; score those observed from it on."""
    samples = stored_samples(estate(spark, root)).select("server_key", "observed_at", *FEATURES)
    model = train(samples.filter(F.col("observed_at") < ts(split)), k=k)
    scored = score(model, samples.filter(F.col("observed_at") >= ts(split)))
    return scored.select("server_key", "observed_at", "cluster", "score", "threshold", "is_anomaly")
