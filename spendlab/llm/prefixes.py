"""Global shingle ordering (rarest first) and adaptive prefix lengths for prefix filtering.

If two sets overlap enough, their prefixes share a token; extending both prefixes by k tokens
guarantees k more. See Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). This holds
for any fixed ordering, so the frequency estimates affect only the cost of a join, never its result.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spendlab.llm.batches import split_rows
from spendlab.llm.frames import aggregate_text_counters
from spendlab.llm.words import Shingles, Words

# A token stores a shingle's frequency level (the log of its estimated count) in the high byte and
# its hash in the low bits. Sorting tokens therefore puts rare shingles first, using only
# platform-independent integer arithmetic.
_LEVEL_SHIFT = 56
_LEVELS_PER_DOUBLING = 2
_LEVEL_OF_ONE = 160

# A sketch counter this many standard deviations above the noise floor indicates a repeated shingle.
_NOISE_DEVIATIONS = 4

# Costs are measured in index entries. Verifying a shingle costs about a tenth of an entry, and
# even a shingle estimated to be unique occasionally matches another document.
_VERIFY_COST = 0.1
_UNSEEN_PARTNERS = 0.01


@dataclass(frozen=True)
class ShingleOrder:
    """Estimates shingle frequencies from two fixed-size sketches of the whole corpus.

    Word counts estimate how often a shingle's words would co-occur by chance. Shingle counts
    detect passages shared by many documents, even when their words are rare.
    """

    width: int
    corpus_level: int
    word_rarity: np.ndarray
    repeat_level: np.ndarray

    @classmethod
    def measure(cls, docs: DataFrame, width: int, sketch_bits: int) -> "ShingleOrder":
        """Build word and shingle frequency sketches, each with ``2 ** sketch_bits`` counters."""
        size = 1 << sketch_bits

        def update_sketches(counters: np.ndarray, texts: pa.Array) -> None:
            words = Words(pc.ascii_lower(texts))
            hashes = words.hashes()
            np.add.at(counters[:size], _counter_index(hashes, size), 1)
            np.add.at(
                counters[size:],
                _counter_index(Shingles(words, width).hashes(hashes), size),
                1,
            )

        word_counts, shingle_counts = aggregate_text_counters(
            docs, 2 * size, update_sketches
        ).reshape(2, size)
        noise_floor = np.median(shingle_counts)
        repeats = shingle_counts - int(
            1 + noise_floor + _NOISE_DEVIATIONS * np.sqrt(noise_floor)
        )
        corpus_level = int(_frequency_level(word_counts.sum()))
        return cls(
            width,
            corpus_level,
            word_rarity=(corpus_level - _frequency_level(word_counts)).astype(np.uint8),
            repeat_level=np.where(
                repeats > 0, _LEVEL_OF_ONE + _frequency_level(repeats), 0
            ).astype(np.uint8),
        )

    def token_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct tokens in ascending order, after ASCII lowercasing."""
        words = Words(pc.ascii_lower(texts))
        size = len(self.word_rarity)
        shingles = Shingles(words, self.width)
        word_hashes = words.hashes()
        hashes = shingles.hashes(word_hashes)
        rarity = shingles.sums(
            self.word_rarity[_counter_index(word_hashes, size)].astype(np.int32)
        )
        expected_levels = np.minimum(_LEVEL_OF_ONE + self.corpus_level - rarity, 255)
        levels = np.maximum(
            expected_levels, self.repeat_level[_counter_index(hashes, size)]
        )
        tokens = (levels.astype(np.uint64) << _LEVEL_SHIFT) | (
            hashes >> (64 - _LEVEL_SHIFT)
        )
        return [_sorted_distinct(row) for row in split_rows(tokens, shingles.bounds)]


def choose_prefix_length(
    tokens: np.ndarray, threshold: Fraction, max_matches: int
) -> int:
    """Return the prefix length of a sorted set that minimizes indexing plus verification cost.

    Each additional token adds its expected matches to the cost, but also requires one more match
    per candidate: m total matches yield at most m / k candidates with k matches each.
    """
    if not len(tokens):
        return 0
    min_overlap = -(-len(tokens) * threshold.numerator // threshold.denominator)
    max_unmatched = len(tokens) - min_overlap
    required_matches = np.arange(1, min(max_matches, min_overlap) + 1)
    levels = (tokens[: max_unmatched + len(required_matches)] >> _LEVEL_SHIFT).astype(
        float
    )
    matches_per_token = (
        np.exp2((levels - _LEVEL_OF_ONE) / _LEVELS_PER_DOUBLING) + _UNSEEN_PARTNERS
    )
    matches = matches_per_token.cumsum()[max_unmatched:]
    cost = (
        required_matches
        + matches
        + matches / required_matches * (len(tokens) * _VERIFY_COST)
    )
    return max_unmatched + int(required_matches[cost.argmin()])


def _counter_index(hashes: np.ndarray, size: int) -> np.ndarray:
    return hashes.view(np.int64) & (size - 1)


def _frequency_level(counts: np.ndarray) -> np.ndarray:
    return np.rint(_LEVELS_PER_DOUBLING * np.log2(np.maximum(counts, 1))).astype(
        np.int16
    )


def _sorted_distinct(tokens: np.ndarray) -> np.ndarray:
    tokens = np.sort(tokens)
    is_first_occurrence = np.ones(len(tokens), bool)
    is_first_occurrence[1:] = tokens[1:] != tokens[:-1]
    return tokens[is_first_occurrence]
