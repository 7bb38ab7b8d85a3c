"""b-bit MinHash (Li and König, "b-Bit Minwise Hashing", 2010) on the texts of one task."""

import itertools
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

# Two to the 64th over the golden ratio, as a multiplier that spreads bits upwards.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# How often the signatures may rule out a pair that is exactly at the threshold.
_ESTIMATE_FALSE_NEGATIVE_RATE = 1e-7


@dataclass(frozen=True)
class MinHash:
    """What counts as a near duplicate, and the signatures that find them.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_percent``. With the default bands, three in a million pairs at 80 percent
    share no band, and two in a billion at 85.
    """

    shingle_words: int = 5
    min_percent: int = 80
    hashes: int = 256
    hashes_per_band: int = 6
    bits: int = 4
    seed: int = 1

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "a signature is whole 64-bit words of 1, 2, 4 or 8 bits per hash"
            )
        if not (self.shingle_words > 0 and 0 < self.hashes_per_band <= self.hashes):
            raise ValueError("a shingle needs a word, and a band some of the hashes")
        if not 0 < self.min_percent <= 100:
            raise ValueError("the similarity is a percentage above 0")

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """The text's shingles as sorted, distinct 64-bit hashes."""
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, _words(text)), np.uint64)
        shingles = words
        for step in range(1, min(self.shingle_words, len(words))):
            shingles = _mix_bits(shingles[:-1]) + words[step:]
        return _sorted_unique(shingles)

    def minima(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """The least value of each set, none of them empty, under each of the hash functions."""
        members = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        permuted = np.empty_like(members)
        least = [
            np.minimum.reduceat(np.multiply(members, factor, out=permuted), starts)
            for factor in self._factors
        ]
        # The low bits of a product depend on few others, so a one-to-one mix brings in the rest.
        return _mix_bits(
            np.stack(least, axis=1).astype(np.uint64) << np.uint64(32) | self._factors
        )

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One key per band of full minima. Texts that share a key are candidates."""
        bands = self.hashes // self.hashes_per_band
        banded = minima[:, : bands * self.hashes_per_band].reshape(
            len(minima), bands, -1
        )
        return banded.sum(axis=2).view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """The low ``bits`` of every minimum, packed into 64-bit words."""
        fields = (minima & np.uint64(2**self.bits - 1)).reshape(
            len(minima), -1, 64 // self.bits
        )
        return np.bitwise_or.reduce(
            fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The similarities by a count of bits, corrected for fields that agree by chance."""
        differences = signature ^ others
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            differences |= differences >> np.uint64(shift)
        lowest_of_each_field = np.uint64((2**64 - 1) // (2**self.bits - 1))
        unequal = np.bitwise_count(differences & lowest_of_each_field).sum(axis=-1)
        return self._corrected(self.hashes - unequal)

    @cached_property
    def least_plausible_estimate(self) -> float:
        """The estimate below which a candidate is not worth confirming, by the binomial tail."""
        chance = 2.0**-self.bits
        agree = chance + (1 - chance) * self.min_percent / 100
        tail = 0.0
        for equal in range(self.hashes if agree < 1 else 0):
            ways = math.log(math.comb(self.hashes, equal))
            unequal = self.hashes - equal
            tail += math.exp(
                ways + equal * math.log(agree) + unequal * math.log1p(-agree)
            )
            if tail > _ESTIMATE_FALSE_NEGATIVE_RATE:
                return self._corrected(equal)
        return 1.0

    @cached_property
    def _factors(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the 32-bit numbers."""
        numbers = [
            xxhash.xxh32_intdigest(b"%d" % at, self.seed) for at in range(self.hashes)
        ]
        return np.array(numbers, np.uint32) | np.uint32(1)

    def _corrected(self, equal: np.ndarray | int) -> np.ndarray | float:
        chance = 2.0**-self.bits
        return (equal / self.hashes - chance) / (1 - chance)


class ShingleSets:
    """The full shingle sets of some texts, numbered without hashing, for exact comparisons."""

    def __init__(self, texts: Sequence[bytes], settings: MinHash) -> None:
        width = settings.shingle_words
        number_of = defaultdict(itertools.count().__next__)
        coded = []
        for text in texts:
            words = _words(text)
            words += [b""] * (width - len(words))
            coded.append(np.fromiter(map(number_of.__getitem__, words), np.int32))

        shingles = codes = np.concatenate(coded)
        for step in range(1, width):
            longer = shingles[:-1].astype(np.int64) * len(number_of) + codes[step:]
            shingles = np.unique(longer, return_inverse=True)[1]
        bounds = itertools.pairwise(np.cumsum([0, *map(len, coded)]))
        self._sets = [
            _sorted_unique(shingles[start : end - width + 1]) for start, end in bounds
        ]
        self._marked = np.zeros(len(codes), bool)
        self._marked_set = 0
        self._marked[self._sets[0]] = True
        self._min_percent = settings.min_percent

    def similar(self, one: int, other: int) -> bool:
        """Whether two texts reach the threshold. Calls with the same ``one`` are cheapest."""
        if one != self._marked_set:
            self._marked[self._sets[self._marked_set]] = False
            self._marked[self._sets[one]] = True
            self._marked_set = one
        shared = np.count_nonzero(self._marked[self._sets[other]])
        either = len(self._sets[one]) + len(self._sets[other]) - shared
        return 100 * shared >= self._min_percent * either


def _words(text: bytes) -> list[bytes]:
    """On bytes, both methods know only ASCII: A to Z, and the six white-space characters."""
    return text.lower().split()


def _sorted_unique(numbers: np.ndarray) -> np.ndarray:
    ordered = np.sort(numbers)
    is_new = np.ones(len(ordered), bool)
    is_new[1:] = ordered[1:] != ordered[:-1]
    return ordered[is_new]


def _mix_bits(numbers: np.ndarray) -> np.ndarray:
    for _ in range(2):
        numbers = numbers * _HASH_MULTIPLIER
        numbers ^= numbers >> np.uint64(32)
    return numbers
