"""Document quality scoring with pooled random-indexing word vectors and a small calibrated neural network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from rowlore.llm.arrays import to_list_array
from rowlore.llm.frames import make_text_udf
from rowlore.llm.network import Network, fit_network
from rowlore.llm.word_vectors import learn_word_vectors, pool


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. It takes 6 MB with the default vectors, regardless of corpus size."""

    word_vectors: np.ndarray
    network: Network


def train(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 20_000,
    hidden_units: int = 32,
) -> QualityModel:
    """Train word vectors on all ``documents``, then fit the network on those labelled 0 or 1 in ``labels``.

    Other label values, null keys and keys with conflicting labels are ignored. Examples are deduplicated by key.
    If either class is missing, the model predicts the smoothed positive rate for every text.

    Args:
        max_examples: maximum number of labelled documents to fit the network on. The keys with the lowest hashes
            are sampled, and 200 bytes per example are collected to the driver.
    """
    spark = documents.sparkSession
    vectors = learn_word_vectors(documents, text=text)
    vectors_bc = spark.sparkContext.broadcast(vectors)

    def embed_texts(texts: pa.Array) -> pa.Array:
        features = pool(texts, vectors_bc.value)
        return to_list_array(
            features.ravel(), features.shape[1] * np.arange(len(features) + 1)
        )

    texts = documents.select(col(key).alias("key"), col(text).alias("text"))
    raw_labels = labels.select(
        col(key).alias("key"), col(label).cast("double").alias("label")
    )
    mean_labels = (
        raw_labels.filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(avg("label").alias("label"))
    )
    valid_labels = mean_labels.filter(col("label").isin(0, 1)).join(
        texts.select("key").distinct(), "key", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("key"), "key").limit(max_examples)
    features = make_text_udf(spark, embed_texts, "array<float>")("text")
    featurized = texts.join(broadcast(sampled_labels), "key").select(
        "key", "label", features.alias("features")
    )
    examples = (
        featurized.groupBy("key", "label")
        .agg(F.max("features").alias("features"))
        .drop("key")
        .toArrow()
    )
    vectors_bc.unpersist()

    num_features = pool(pa.array([], pa.string()), vectors).shape[1]
    inputs = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    targets = examples["label"].to_numpy()
    order = np.lexsort([targets, *inputs.T])
    return QualityModel(
        vectors, fit_network(inputs[order], targets[order], hidden_units)
    )


def classify(
    documents: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when ``score >= threshold``.

    Each score is computed from the full text and depends on nothing else. Null, empty and whitespace-only texts
    all get the score of a text with no words.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            model_bc.value.network.probabilities(
                pool(texts, model_bc.value.word_vectors)
            )
        )

    scored = documents.withColumn(
        "score", make_text_udf(documents.sparkSession, score_texts, "double")(text)
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
