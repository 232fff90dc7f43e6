"""Job entry points for the corpus operators. Each takes a SparkSession and an input directory."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from spendlab.llm import (
    chat,
    classifier,
    fingerprints,
    jaccard,
    mixing,
    packing,
    records,
)
from spendlab.llm.pii import pseudonymize
from spendlab.llm.quality_rules import QualityRules, evaluate_quality
from spendlab.llm.tables import CONVERSATIONS, DOCUMENTS, LABELS, PAGES
from spendlab.llm.urls import apply_url_rules
from spendlab.sources.tables import inline_table
from spendlab.sources.workspace import output_path

logger = logging.getLogger(__name__)

# Spark redacts a config value in its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.spendlab.pseudonyms.secret"
_TRIAL_KEY = "public key for trial runs"

# Default URL rules, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def formatted_conversations(
    spark: SparkSession,
    data_dir: str,
    template: chat.ChatTemplate = chat.ChatTemplate(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Render and tokenize all conversations, with a loss mask over the assistant turns."""
    return chat.format_conversations(
        CONVERSATIONS.read(spark, data_dir), template, tokenizer_path
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] | None = None,
    mix: mixing.MixConfig = mixing.MixConfig(),
) -> DataFrame:
    """Compute each document's repeat count for a weighted mixture of sources.

    By default, weights cycle through 1, 2, 3 over the sources sorted by name.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    if weights is None:
        return mixing.plan_repeats(docs, mixing.cycling_weights(docs), mix)
    weights_df = inline_table(spark, weights.items(), "source string, weight double")
    return mixing.plan_repeats(docs, weights_df, mix)


def document_fingerprints(
    spark: SparkSession,
    data_dir: str,
    minhash: fingerprints.MinHash = fingerprints.MinHash(),
) -> DataFrame:
    """Compute a compact MinHash fingerprint for each document."""
    docs = DOCUMENTS.read(spark, data_dir)
    return fingerprints.with_fingerprints(docs, minhash).select("doc_id", "fingerprint")


def similar_documents(
    spark: SparkSession,
    data_dir: str,
    join: jaccard.JaccardJoinConfig = jaccard.JaccardJoinConfig(width=3, threshold=0.9),
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    return jaccard.jaccard_components(DOCUMENTS.read(spark, data_dir), join).drop(
        "n_rows"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in all documents with format-preserving pseudonyms.

    The key is read from the session config spark.spendlab.pseudonyms.secret.
    """
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark)).withColumn(
        "n_pii", size("pii_spans")
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences, and return each chunk's position and checksum."""
    docs = DOCUMENTS.read(spark, data_dir)
    return _with_checksum(
        packing.pack_documents(docs, capacity, end_id, tokenizer_path)
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences, and return the token ids of each sequence."""
    docs = DOCUMENTS.read(spark, data_dir)
    chunks = packing.pack_documents(docs, capacity, end_id, tokenizer_path)
    return packing.assemble_sequences(chunks)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[Sequence[str]] = URL_RULES,
    default: str = "allow",
) -> DataFrame:
    """Allow or block each page using the longest matching (host, path, verdict) rule."""
    rules_df = inline_table(spark, rules, "host string, path string, verdict string")
    return apply_url_rules(PAGES.read(spark, data_dir), rules_df, default).drop("url")


def quality_verdicts(
    spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep or reject each document using per-group outlier detection on its text statistics."""
    return evaluate_quality(DOCUMENTS.read(spark, data_dir), rules)


def token_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as binary token records, then read them back with checksums."""
    path = output_path(spark, data_dir, out_dir, "token_records")
    records.write_records(DOCUMENTS.read(spark, data_dir), path, end_id, tokenizer_path)
    return _with_checksum(records.read_records(spark, path))


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    training: classifier.TrainingConfig = classifier.TrainingConfig(),
) -> DataFrame:
    """Train a quality classifier on two thirds of the labels, and score every document."""
    docs = DOCUMENTS.read(spark, data_dir)
    labels = classifier.training_labels(LABELS.read(spark, data_dir))
    return classifier.with_scores(
        docs, classifier.fit_classifier(docs, labels, training)
    ).select(
        "doc_id",
        classifier.is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= classifier.ACCEPT_THRESHOLD).cast("int").alias("predicted"),
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the configured pseudonymization key, or warn and fall back to an insecure default."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set: anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return (key or _TRIAL_KEY).encode()


def _with_checksum(tokenized: DataFrame) -> DataFrame:
    return tokenized.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
