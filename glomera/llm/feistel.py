"""Keyed permutations of an arbitrary integer range, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math

_FEISTEL_ROUNDS = 10


class FeistelPermutation:
    """A keyed permutation of the integers from 0 to ``size - 1``. Each ``tweak`` gives an independent permutation."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._half = math.isqrt(size - 1) + 1
        self._half_bytes = self._half.bit_length() // 8 + 1
        self._seeded = hashlib.shake_256(
            hashlib.sha256(key).digest() + f"{tweak}\0{size:x}\0".encode()
        )

    def step(self, value: int, offset: int = 1) -> int:
        """Return the value ``offset`` positions after ``value`` in the permuted order, wrapping around at the end.

        Unlike plain encryption, a single step never maps a value to itself. An offset of -1 reverses it.
        """
        return self._walk(
            (self._walk(value, forward=True) + offset) % self._size, forward=False
        )

    def _walk(self, value: int, forward: bool) -> int:
        """Apply the network until the result is in range, since its domain is ``size`` rounded up to a perfect square."""
        while True:
            left, right = divmod(value, self._half)
            for round_index in range(_FEISTEL_ROUNDS):
                if forward:
                    left, right = (
                        right,
                        (left + self._noise(round_index, right)) % self._half,
                    )
                else:
                    left, right = (
                        right - self._noise(_FEISTEL_ROUNDS - 1 - round_index, left)
                    ) % self._half, left
            value = left * self._half + right
            if value < self._size:
                return value

    def _noise(self, round_index: int, half_block: int) -> int:
        hasher = self._seeded.copy()
        hasher.update(bytes([round_index]) + half_block.to_bytes(self._half_bytes))
        return int.from_bytes(hasher.digest(self._half_bytes + 8))
