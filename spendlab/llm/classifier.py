"""Quality classifier: a small, calibrated neural network on pooled random-indexing vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, crc32, lit, xxhash64

from spendlab.llm.batches import bounded_slices
from spendlab.llm.frames import share
from spendlab.llm.network import Network
from spendlab.llm.word_vectors import WordVectors
from spendlab.llm.words import Words

ACCEPT_THRESHOLD = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and the limit on training set size.

    Word vectors of size ``dimensions`` are learned from all texts, with words hashed into
    ``spellings`` buckets. The network has ``hidden`` units and is trained on the driver, on a
    seeded sample of at most ``max_examples`` labelled documents.
    """

    dimensions: int = 64
    spellings: int = 1 << 15
    hidden: int = 32
    max_examples: int = 20_000
    seed: int = 42


@dataclass(frozen=True)
class QualityClassifier:
    """Predict the probability that a document's quality label is 1, using only its text."""

    vectors: WordVectors
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score texts without truncation. Texts that are null or have no words score 0."""
        scores = np.zeros(len(texts))
        for part in bounded_slices(texts):
            words = Words(texts[part])
            scores[part] = self.network.probabilities(self.vectors.pool(words)) * (
                words.counts > 0
            )
        return scores


def is_held_out(doc_id: Column) -> Column:
    """Check whether a document is in the test set, a one-third holdout selected by ID hash."""
    return crc32(doc_id.cast("string")) % 3 == 1


def training_labels(labels: DataFrame) -> DataFrame:
    """Drop the held-out labels."""
    return labels.filter(~is_held_out(col("doc_id")))


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityClassifier:
    """Train on documents (``doc_id``, ``text``) and labels (``doc_id``, ``quality`` 0 or 1).

    Null or conflicting labels are ignored, as are labels whose document is missing or has no words.
    Examples are deduplicated by ID. If fewer than two classes remain, all texts with words get the
    same score (0.5 if there are no labels). Other columns are ignored.
    Partitioning doesn't affect the model.
    """
    vectors = WordVectors.learn(docs, config.dimensions, config.spellings, config.seed)
    vectors_bc = share(docs.sparkSession, vectors)

    @arrow_udf("array<double>")
    def embed_texts(texts: pa.Array) -> pa.Array:
        parts = (
            vectors_bc.value.pool(Words(texts[part])) for part in bounded_slices(texts)
        )
        return pa.array([row for part in parts for row in part], pa.list_(pa.float64()))

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(_sample_labels(docs, labels, config)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(embed_texts("text")))
        .toDF("doc_id", "label", "inputs")
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(examples["inputs"]).to_numpy().reshape(-1, vectors.pooled_size)
    )
    has_words = features.any(axis=1)
    targets = examples["label"].to_numpy()[has_words]
    network = Network.fit(features[has_words], targets, config.hidden, config.seed)
    return QualityClassifier(vectors, network)


def with_scores(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add a ``score`` column computed from ``text``, replacing any existing one."""
    return docs.withColumn("score", _build_score_column(docs.sparkSession, classifier))


def filter_accepted(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Keep rows whose text scores at least 0.5, leaving their columns unchanged."""
    return docs.filter(
        _build_score_column(docs.sparkSession, classifier) >= ACCEPT_THRESHOLD
    )


def _sample_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample at most ``max_examples`` labels of existing documents to bound the broadcast size."""
    return (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64(lit(config.seed), "doc_id"), "doc_id")
        .limit(config.max_examples)
    )


def _build_score_column(spark: SparkSession, classifier: QualityClassifier) -> Column:
    classifier_bc = share(spark, classifier)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(classifier_bc.value.scores(texts))

    return score("text")
