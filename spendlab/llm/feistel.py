"""Format-preserving encryption built on keyed permutations of arbitrary integer ranges."""

import hashlib
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

_ROUNDS = 10


class Feistel:
    """A balanced Feistel network over the next even power of two, cycle-walked to stay in range."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._keyed = hashlib.shake_256(
            hashlib.sha256(key).digest() + f"{tweak}:{size}:".encode()
        )

    def encrypt(self, value: int) -> int:
        """Encrypt an integer in ``[0, size)`` to an integer in the same range."""
        return self._walk(value, range(_ROUNDS))

    def decrypt(self, value: int) -> int:
        """Invert ``encrypt``."""
        return self._walk(value, range(_ROUNDS)[::-1])

    def advance(self, value: int, steps: int) -> int:
        """Advance a value by ``steps`` positions in the keyed cyclic order of the range.

        Unlike ``encrypt``, a single step has no fixed points when ``size`` is greater than 1.
        """
        return self.decrypt((self.encrypt(value) + steps) % self.size)

    def _walk(self, value: int, rounds: Iterable[int]) -> int:
        modulus = 1 << self._half_bits
        half_bytes = (self._half_bits + 7) // 8
        while True:
            left, right = divmod(value, modulus)
            for round_number in rounds:
                hasher = self._keyed.copy()
                hasher.update(bytes([round_number]) + right.to_bytes(half_bytes))
                left, right = right, left ^ (
                    int.from_bytes(hasher.digest(half_bytes)) % modulus
                )
            value = right * modulus + left
            if value < self.size:
                return value


@dataclass(frozen=True, repr=False)
class FormatCipher:
    """Format-preserving cipher that pseudonymizes a value, or restores it if ``steps`` is -1."""

    key: bytes
    steps: int = 1

    def recode(self, tweak: str, fields: Sequence, domains: Sequence[Sequence]) -> list:
        """Permute the fields as one mixed-radix integer, keeping each within its own domain."""
        rank = 0
        for field, domain in zip(fields, domains, strict=True):
            rank = rank * len(domain) + domain.index(field)
        size = math.prod(map(len, domains))
        rank = Feistel(self.key, tweak, size).advance(rank, self.steps)
        recoded = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            recoded.append(domain[index])
        return recoded[::-1]

    def recode_text(self, tweak: str, text: str, alphabets: Sequence[str]) -> str:
        """Recode the characters found in ``alphabets``, leaving all others unchanged."""
        domains = {i: a for i, char in enumerate(text) for a in alphabets if char in a}
        recoded = self.recode(tweak, [text[i] for i in domains], list(domains.values()))
        replacements = dict(zip(domains, recoded))
        return "".join(replacements.get(i, char) for i, char in enumerate(text))
