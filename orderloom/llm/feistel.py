"""Keyed permutations over integer ranges of any size, using a Feistel network with cycle walking.

Follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

ROUNDS = 10


class FeistelPermutation:
    """Pseudorandom permutation of ``range(size)``, independent for each key, size and tweak."""

    def __init__(self, key: bytes, size: int, tweak: str):
        self._size = size
        self._half = math.isqrt(size - 1) + 1
        self._key = hashlib.blake2b(f"{size:x} {tweak}".encode(), key=key).digest()

    def forward(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._half)
            for round_idx in range(ROUNDS):
                left, right = right, (left + self._noise(round_idx, right)) % self._half
            if (value := left * self._half + right) < self._size:
                return value

    def backward(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._half)
            for round_idx in reversed(range(ROUNDS)):
                left, right = (right - self._noise(round_idx, left)) % self._half, left
            if (value := left * self._half + right) < self._size:
                return value

    def _noise(self, round_idx: int, half_block: int) -> int:
        hasher = hashlib.shake_256(self._key + f"{round_idx} {half_block:x}".encode())
        return int.from_bytes(hasher.digest(self._half.bit_length() // 8 + 16))


class CyclicPermutation:
    """Maps each value to its successor in a secret keyed cycle. A ``step`` of -1 is the inverse.

    Unlike a plain random permutation, this has no fixed points.
    """

    def __init__(self, key: str | bytes, step: int = 1):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.blake2b(
            key.encode() if isinstance(key, str) else key
        ).digest()
        self._step = step

    def number(self, value: int, size: int, tweak: str) -> int:
        permutation = FeistelPermutation(self._key, size, tweak)
        return permutation.backward((permutation.forward(value) + self._step) % size)

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as one mixed-radix integer, keeping each symbol in its alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]
