"""A near-duplicate pair classifier trained on judged pairs (Spark MLlib).

Features per pair come from the job signatures and the texts: the share of
equal signature slots, the number of equal bands, the token-count ratio,
log token counts, and whether host and language labels match. A logistic
regression is fitted on the training split; every pair gets a probability.
The split is a deterministic hash of the pair, so reruns agree.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupsift.config import JOB
from dupsift.operators.minhash import equal_slot_share
from dupsift.operators.text import tokens_column

FEATURES = ["slot_share", "equal_bands", "length_ratio", "log_tokens_a", "log_tokens_b", "same_host", "same_lang"]

# One pair in five (by a hash of the pair) is held out for evaluation.
HOLDOUT_BUCKETS = 5


def _equal_bands(sa: Column, sb: Column) -> Column:
    total = F.lit(0)
    for i in range(JOB.bands):
        same = F.lit(True)
        for k in range(JOB.rows):
            same = same & (sa.getItem(i * JOB.rows + k) == sb.getItem(i * JOB.rows + k))
        total = total + F.when(same, 1).otherwise(0)
    return total


def pair_features(pairs: DataFrame, docs: DataFrame, signatures: DataFrame) -> DataFrame:
    """(doc_a, doc_b, label, <features>) for labelled pairs of known documents."""
    info = docs.select(
        "doc_id", "host", "lang", F.size(tokens_column(F.col("text"), JOB)).alias("n_tokens")
    ).join(signatures, "doc_id")
    a = info.select([F.col(c).alias(f"{c}_a") for c in info.columns])
    b = info.select([F.col(c).alias(f"{c}_b") for c in info.columns])
    joined = pairs.join(a, pairs.doc_a == a.doc_id_a).join(b, pairs.doc_b == b.doc_id_b)
    na, nb = F.col("n_tokens_a").cast("double"), F.col("n_tokens_b").cast("double")
    return joined.select(
        "doc_a",
        "doc_b",
        "label",
        equal_slot_share(F.col("signature_a"), F.col("signature_b"), JOB.num_perm).alias("slot_share"),
        _equal_bands(F.col("signature_a"), F.col("signature_b")).cast("double").alias("equal_bands"),
        F.when(F.greatest(na, nb) > 0, F.least(na, nb) / F.greatest(na, nb)).otherwise(1.0).alias("length_ratio"),
        F.log1p(na).alias("log_tokens_a"),
        F.log1p(nb).alias("log_tokens_b"),
        F.col("host_a").eqNullSafe(F.col("host_b")).cast("double").alias("same_host"),
        F.col("lang_a").eqNullSafe(F.col("lang_b")).cast("double").alias("same_lang"),
    )


def train_and_score(features: DataFrame) -> DataFrame:
    """Fit on the training split; return every pair with split, probability, prediction."""
    split = F.when(F.pmod(F.xxhash64("doc_a", "doc_b"), F.lit(HOLDOUT_BUCKETS)) == 0, "test").otherwise("train")
    data = features.withColumn("split", split).withColumn("y", F.col("label").cast("double"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01, maxIter=100),
        ]
    ).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "doc_a",
        "doc_b",
        "label",
        "split",
        vector_to_array("probability").getItem(1).alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )
