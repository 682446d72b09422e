"""Keyed permutations of finite ranges, using a Feistel network with cycle walking.

The construction follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002), with
SHAKE-256 as the round function. It is not the certified FF1 algorithm.
"""

import hashlib
import math
from collections.abc import Sequence

ROUNDS = 10


class Feistel:
    """A keyed family of permutations, or their inverses, with one per tweak and domain size."""

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._inverse = inverse

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Apply a keyed permutation of `range(domain_size)` to `value`."""
        half_bits = max(1, math.ceil((domain_size - 1).bit_length() / 2))
        half_bytes = math.ceil(half_bits / 8)
        mask = (1 << half_bits) - 1
        seed = hashlib.sha256(self._key + f"{domain_size:x}:{tweak}".encode()).digest()

        def round_function(round_index: int, half: int) -> int:
            message = seed + bytes([round_index]) + half.to_bytes(half_bytes)
            return int.from_bytes(hashlib.shake_256(message).digest(half_bytes)) & mask

        # The network's domain is up to 4x larger, so cycle-walk until the value is in range.
        while True:
            left, right = value >> half_bits, value & mask
            for round_index in (
                reversed(range(ROUNDS)) if self._inverse else range(ROUNDS)
            ):
                left, right = right, left ^ round_function(round_index, right)
            value = right << half_bits | left
            if value < domain_size:
                return value

    def permute_text(self, text: str, alphabets: Sequence[str], tweak: str) -> str:
        """Apply a format-preserving permutation to `text`, given one alphabet per position."""
        value = 0
        for character, alphabet in zip(text, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(character)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        characters = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            characters.append(alphabet[digit])
        return "".join(reversed(characters))
