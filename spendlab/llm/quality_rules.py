"""Reject documents whose text statistics are outliers for their language and source."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from spendlab.llm.batches import bounded_slices, lengths_to_offsets, spans_to_indices
from spendlab.llm.mcd import chi_square_quantile, fit_mcd, squared_distance
from spendlab.llm.words import Shingles, Words
from spendlab.operators.joins import lookup_join
from spendlab.sources.workspace import stage

_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_EXTRA_COUNTS = ("n_lines", "n_capitals")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WIDTH = 3

# Each feature's SQL expression, transformed to be roughly symmetric, and its noise floor: a
# deviation that is always considered insignificant.
_FEATURES = {
    "length": ("ln(n_words)", 0.5),
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.03),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.12),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.12),
}
_GLOBAL_GROUP = ""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two base rules and for per-group outlier detection.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in
    repeated passages. Each group's model is fitted to its most central ``support`` fraction, and
    would accept the ``coverage`` fraction of normally distributed data. Language and source groups
    with fewer than ``min_group`` documents fall back to the global model.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    coverage: float = 0.9999
    min_group: int = 100

    def __post_init__(self):
        if self.min_words < 1 or not (
            0.5 <= self.support < 1 and 0 < self.coverage < 1
        ):
            raise ValueError(
                "min_words must be positive, support in [0.5, 1), coverage in (0, 1)"
            )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate documents (``doc_id``, ``text``, ``lang``, ``source``) on their full text.

    Returns one row per input row: ``doc_id``, the ``text_statistics`` counts, ``base_failed`` (a
    base rule failed), ``kept``, and the robust Mahalanobis ``distance`` from its group. Models are
    fitted on all documents that pass the base rules, including duplicates. The distance is null and
    ignored if a base rule failed or the corpus has fewer than ``min_group`` passing documents.

    A null text has no words, and a null language or source is treated as a regular value. Other
    columns are ignored, and empty input returns no rows.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    features = {
        name: when(~base_failed, expr(sql)) for name, (sql, _) in _FEATURES.items()
    }
    doc_stats = stage(_compute_document_stats(docs)).withColumns(
        {"base_failed": base_failed, **features}
    )

    group_and_global = explode(array("group", lit(_GLOBAL_GROUP))).alias("group")
    training_data = doc_stats.filter(~base_failed).select(group_and_global, *features)
    noise_floors = {name: deviation for name, (_, deviation) in _FEATURES.items()}
    models = fit_mcd(training_data, noise_floors, rules.support, rules.min_group)

    with_models = lookup_join(doc_stats, models, ["group"], "left")
    if global_model := models.filter(col("group") == _GLOBAL_GROUP).first():
        with_models = with_models.withColumns(
            {
                name: coalesce(name, lit(global_model[name]))
                for name in ("center", "whitening")
            }
        )
    max_distance = chi_square_quantile(rules.coverage, len(features)) ** 0.5
    is_accepted = ~col("base_failed") & coalesce(
        col("distance") <= max_distance, lit(True)
    )
    return with_models.withColumn(
        "distance", sqrt(squared_distance(list(features)))
    ).select(
        "doc_id",
        *_BASE_COUNTS,
        "base_failed",
        is_accepted.alias("kept"),
        "distance",
        *_EXTRA_COUNTS,
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the following counts for each text in a batch:

    - ``n_words``: words
    - ``word_chars``: code points in words
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text
    - ``n_lines``: non-blank lines
    - ``n_capitals``: ASCII uppercase letters
    """
    words = Words(texts)
    data = words.data
    n_lines, n_distinct = np.array(
        [*map(_count_lines, texts.cast(pa.binary()).to_pylist())]
    ).T
    return {
        "n_words": words.counts,
        "word_chars": words.count_bytes(words.in_word & (data & 0xC0 != 0x80)),
        "n_symbols": words.count_bytes(_IS_SYMBOL.take(data)),
        "n_dup_lines": n_lines - n_distinct,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": words.count_bytes((data >= ord("A")) & (data <= ord("Z"))),
    }


def _compute_document_stats(docs: DataFrame) -> DataFrame:
    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                keys = {name: batch[name][row_slice] for name in ("doc_id", "group")}
                yield pa.record_batch(keys | text_statistics(batch["text"][row_slice]))

    texts = docs.select("doc_id", to_json(struct("lang", "source")), "text")
    texts = texts.toDF("doc_id", "group", "text")
    count_fields = [
        StructField(name, LongType()) for name in _BASE_COUNTS + _EXTRA_COUNTS
    ]
    return texts.mapInArrow(
        compute_stats, StructType([*texts.schema[:2], *count_fields])
    )


def _count_lines(text: bytes | None) -> tuple[int, int]:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    shingles = Shingles(words, _REPEAT_WIDTH)
    text_indices = np.repeat(
        np.arange(len(words.counts), dtype=np.uint64), shingles.counts
    )
    keys = shingles.hashes(words.hashes()) + text_indices
    _, inverse, occurrences = np.unique(keys, return_inverse=True, return_counts=True)
    repeat_starts = spans_to_indices(words.bounds[:-1], shingles.counts)[
        occurrences[inverse] > 1
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[np.add.outer(repeat_starts, np.arange(_REPEAT_WIDTH))] = True
    return np.diff(lengths_to_offsets(is_repeated)[words.bounds])
