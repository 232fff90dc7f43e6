"""Document fingerprints by one-permutation, b-bit MinHash, with built-in functions only.

See Li, Owen and Zhang, "One Permutation Hashing" (2012); Shrivastava, "Optimal Densification for
Fast and Accurate Minwise Hashing" (2017); and Li and König, "b-Bit Minwise Hashing" (2010).
A fingerprint is a function of one row, so making it needs no shuffle and knows no skew.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    col,
    conv,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from spendlab.functions.arrays import evaluate_once
from spendlab.llm.words import split_words

_HASH_BITS = 63
_WORD_BITS = 32
_PROBES = 16


@dataclass(frozen=True)
class MinHash:
    """Shingles of ``width`` words, hashed once into ``bins`` bins that keep ``bits`` bits each.

    With the defaults a fingerprint takes 128 bytes, and estimates err by about 0.03.
    """

    width: int = 5
    bins: int = 256
    bits: int = 4
    seed: int = 42

    def __post_init__(self):
        if self.width < 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("width must be positive, and bits 1, 2, 4, 8 or 16")
        if self.bins < _WORD_BITS or self.bins.bit_count() != 1:
            raise ValueError(f"bins must be a power of two, at least {_WORD_BITS}")

    def fingerprint(self, text: Column) -> Column:
        """Fingerprint a whole text, in lower case, as ``bins * bits / 8`` bytes.

        A text with fewer words than a shingle is one shingle. So null, empty and blank texts have
        one fingerprint, which is like no other.
        """
        hashes = sort_array(
            evaluate_once(split_words(lower(text)), self._shingle_hashes)
        )
        return evaluate_once(
            hashes,
            lambda h: evaluate_once(self._minima(h), lambda m: self._packed(h, m)),
        )

    def similarity(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity behind two fingerprints, from 0 to 1.

        Unequal minima agree in their stored bits by chance, and that share is taken out.
        """
        lowest_bits = sum(1 << at for at in range(0, _WORD_BITS, self.bits))

        def add_differing_bins(total: Column, flips: Column) -> Column:
            shifted = (shiftright(flips, by) for by in range(self.bits))
            any_flip = reduce(lambda left, right: left.bitwiseOR(right), shifted)
            return total + bit_count(any_flip.bitwiseAND(lowest_bits))

        words = (
            evaluate_once(fingerprint, self._unpacked)
            for fingerprint in (first, second)
        )
        flipped = zip_with(*words, lambda left, right: left.bitwiseXOR(right))
        differing = aggregate(flipped, lit(0), add_differing_bins)
        estimate = 1 - differing / (self.bins * (1 - 2.0**-self.bits))
        return evaluate_once(
            estimate, lambda value: when(value < 0, 0.0).otherwise(value)
        )

    def _shingle_hashes(self, words: Column) -> Column:
        def shingle_hash(first: Column) -> Column:
            window = (get(words, first + offset) for offset in range(self.width))
            return shiftrightunsigned(
                xxhash64(lit(self.seed), *window), 64 - _HASH_BITS
            )

        last = greatest(F.size(words) - self.width, lit(0))
        return transform(sequence(lit(0), last), shingle_hash)

    def _bin(self, value: Column) -> Column:
        return shiftright(value, _HASH_BITS - (self.bins.bit_length() - 1)).cast("int")

    def _minima(self, ascending: Column) -> Column:
        """List each bin's least hash, or null. The top bits name the bin, so bins come in order."""

        def bins_reached(value: Column, at: Column) -> Column:
            previous = coalesce(self._bin(get(ascending, at - 1)), lit(-1))
            return array_repeat(value, self._bin(value) - previous)

        next_hashes = flatten(transform(ascending, bins_reached))
        return transform(
            next_hashes, lambda value, at: when(self._bin(value) == at, value)
        )

    def _densified(self, hashes: Column, minima: Column, number: Column) -> Column:
        """Give a bin's minimum, or that of the first full bin in this bin's own probe sequence.

        The sequence is the same for all texts: some random bins, then all bins in a random order.
        So it always ends, and its second part takes one step per shingle of a short text.
        """
        probes = [
            get(minima, pmod(F.hash(number, lit(attempt)), lit(self.bins)))
            for attempt in range(_PROBES)
        ]
        ranked = transform(hashes, lambda h: array(xxhash64(number, self._bin(h)), h))
        return coalesce(get(minima, number), *probes, array_min(ranked)[1])

    def _packed(self, hashes: Column, minima: Column) -> Column:
        """Pack the low bits of all bins, rehashed by bin so that borrowed minima err apart."""
        per_word = _WORD_BITS // self.bits

        def append(word: Column, number: Column) -> Column:
            value = xxhash64(self._densified(hashes, minima, number), number)
            return shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        def hex_word(word_number: Column) -> Column:
            numbers = sequence(
                word_number * per_word, word_number * per_word + (per_word - 1)
            )
            word = aggregate(numbers, lit(0).cast("long"), append)
            return lpad(F.hex(word), _WORD_BITS // 4, "0")

        return unhex(array_join(transform(self._word_numbers(), hex_word), ""))

    def _unpacked(self, fingerprint: Column) -> Column:
        size = _WORD_BITS // 8

        def word(number: Column) -> Column:
            digits = F.hex(substring(fingerprint, number * size + 1, size))
            return conv(digits, 16, 10).cast("long")

        return transform(self._word_numbers(), word)

    def _word_numbers(self) -> Column:
        return sequence(lit(0), lit(self.bins * self.bits // _WORD_BITS - 1))


def with_fingerprints(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text``, replacing any column of that name.

    All rows and other columns are kept as they are, so an empty table stays empty.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint(col("text")))
