"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve their input columns.
Edge cases are handled as documented by the underlying operators.
"""

from hashlib import pbkdf2_hmac

from pyspark.sql import DataFrame, SparkSession

from spendlab.llm.classifier import fit_classifier, filter_accepted, training_labels
from spendlab.llm.jaccard import drop_near_duplicates
from spendlab.llm.jobs import get_pseudonym_key
from spendlab.llm.mixing import cycling_weights, mix_documents
from spendlab.llm.packing import pack_documents
from spendlab.llm.pii import pseudonymize
from spendlab.llm.tables import DOCUMENTS, LABELS
from spendlab.sources import files
from spendlab.sources.versioned import VersionedTable
from spendlab.sources.workspace import output_path

# The stored input fingerprint derives from the pseudonym key, so hash slowly to resist brute force.
_MARK_ITERATIONS = 100_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop documents that are blank or score below 0.5."""
    labels = training_labels(LABELS.read(spark, sf_dir))
    return filter_accepted(docs, fit_classifier(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with length-preserving pseudonyms. No rows are dropped."""
    return pseudonymize(docs, get_pseudonym_key(spark), with_spans=False)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights 1, 2, 3, 1, ..., targeting the same total word count."""
    return mix_documents(docs, cycling_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack the chunks into 2,048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each stage's output as Parquet.

    Output goes to ``<out_dir>/pipeline/<stage>``, by default in a new directory of the shared
    workspace. Rerunning with the same ``out_dir``, input files and key skips completed stages.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    path = output_path(spark, sf_dir, out_dir, "pipeline")
    fingerprint = _input_fingerprint(spark, sf_dir)
    for name, transform in STAGES:
        stage_table = VersionedTable(spark, f"{path}/{name}")
        if stage_table.mark() != fingerprint:
            stage_table.replace(transform(spark, docs, sf_dir), fingerprint)
        docs = stage_table.read()
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> int:
    salt = " ".join(
        files.fingerprint(spark, t.path(sf_dir)) for t in (DOCUMENTS, LABELS)
    )
    digest = pbkdf2_hmac(
        "sha256", get_pseudonym_key(spark), salt.encode(), _MARK_ITERATIONS
    )
    return int.from_bytes(digest[:8])
