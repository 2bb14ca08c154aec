"""Word shingles, MinHash signatures, and a sequential Bayesian test for signature pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripflow.llm.batches import lengths_to_offsets, run_starts, mix64

_BATCH_SLOTS = 32
_SHINGLES_PER_BATCH = 512
# Signatures store one byte per MinHash value, so different values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_GRID_POINTS = 10_000


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and false negative tolerance for near-duplicate detection.

    Texts are ASCII-lowercased and split into words on ASCII whitespace. A text's shingle set holds
    its distinct n-grams of ``shingle_words`` words, or a single shingle if it has fewer words. Two
    texts are near duplicates if their Jaccard similarity is at least ``min_percent`` percent.

    ``miss_probability`` is the false negative rate for a pair exactly at the threshold. Half of it
    determines the number of LSH bands of ``band_slots`` hashes, and the other half is split across
    the steps of the Bayesian test.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-6
    band_slots: int = 7

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_slots) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "need a word per shingle, a slot per band, and 1 to 100 percent"
            )
        if not 0 < self.miss_probability < 1:
            raise ValueError("the miss probability lies between 0 and 1")

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands needed to meet the false negative target."""
        band_miss_rate = 1 - (self.min_percent / 100) ** self.band_slots
        return (
            math.ceil(math.log(self.miss_probability / 2, band_miss_rate))
            if band_miss_rate
            else 1
        )

    @cached_property
    def slots(self) -> int:
        """The signature length needed for all bands, rounded up to whole batches."""
        return -(-self.bands * self.band_slots // _BATCH_SLOTS) * _BATCH_SLOTS

    @cached_property
    def min_matches(self) -> list[int]:
        """The minimum number of matches to remain a candidate after each batch of slots.

        With fewer matches, the posterior probability that the pair is a near duplicate, given a
        uniform prior on its similarity, is below the batch's share of the miss probability.
        """
        steps = range(_BATCH_SLOTS, self.slots + 1, _BATCH_SLOTS)
        min_posterior = self.miss_probability / 2 / len(steps)
        thresholds, matches = [], 0
        for num_compared in steps:
            while (
                matches < num_compared
                and self.posterior(matches, num_compared) < min_posterior
            ):
                matches += 1
            thresholds.append(matches)
        return thresholds

    def posterior(self, matches: int, num_compared: int) -> float:
        """Return the probability that a pair is a near duplicate, given its slot match count."""
        similarity = (np.arange(_GRID_POINTS) + 0.5) / _GRID_POINTS
        match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        log_likelihood = matches * np.log(match_prob) + (
            num_compared - matches
        ) * np.log1p(-match_prob)
        weights = np.exp(log_likelihood - log_likelihood.max())
        return weights[100 * similarity >= self.min_percent].sum() / weights.sum()

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row indices of signature pairs that pass every step of the Bayesian test."""
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for step, threshold in enumerate(self.min_matches):
            batch = slice(step * _BATCH_SLOTS, (step + 1) * _BATCH_SLOTS)
            matches += (left[candidates, batch] == right[candidates, batch]).sum(axis=1)
            candidates = candidates[matches >= threshold]
            matches = matches[matches >= threshold]
            if not len(candidates):
                break
        return candidates

    def hashed_sets(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """Return each text's shingle set as 64-bit hashes."""
        shingles = _Shingles(texts, self.shingle_words)
        return shingles.sets(shingles.hashes())

    def sketch(
        self, texts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the shingle set size, MinHash signature and LSH band keys for each text."""
        multipliers = (
            mix64(np.arange(1, self.slots + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        min_hashes = np.full((len(texts), self.slots), 2**32 - 1, np.uint32)
        sizes = np.zeros(len(texts), np.int64)
        for row, hashes in enumerate(self.hashed_sets(texts)):
            sizes[row], values = len(hashes), hashes.astype(np.uint32) | 1
            for start in range(0, len(values), _SHINGLES_PER_BATCH):
                permuted = (
                    values[start : start + _SHINGLES_PER_BATCH, None] * multipliers
                )
                np.minimum(min_hashes[row], permuted.min(axis=0), out=min_hashes[row])
        mixed = mix64(min_hashes + (np.arange(self.slots, dtype=np.uint64) << 32))
        banded = mixed[:, : self.bands * self.band_slots].reshape(
            -1, self.bands, self.band_slots
        )
        return sizes, mixed.astype(np.uint8), banded.sum(axis=2).view(np.int64)


class ExactShingleSets:
    """Full shingle sets for a small batch of texts, compared by words rather than hashes."""

    def __init__(self, texts: pa.StringArray, similarity: Similarity) -> None:
        shingles = _Shingles(texts, similarity.shingle_words)
        shingle_ids = shingles.numbers()
        self._sets = list(shingles.sets(shingle_ids))
        self._is_marked = np.zeros(len(shingle_ids) + shingles.vocabulary_size, bool)
        self._min_percent = similarity.min_percent

    def are_linked(self, left_index: int, right_index: int) -> bool:
        """Return whether the texts at the two indices are near duplicates."""
        left = self._sets[left_index]
        right = self._sets[right_index]
        self._is_marked[left] = True
        overlap = np.count_nonzero(self._is_marked[right])
        self._is_marked[left] = False
        return overlap > 0 and 100 * overlap >= self._min_percent * (
            len(left) + len(right) - overlap
        )


class _Shingles:
    """All shingles in a batch of texts, in order and including duplicates."""

    def __init__(self, texts: pa.StringArray, width: int) -> None:
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        word_lists = pc.ascii_split_whitespace(trimmed)
        self._words = word_lists.flatten().dictionary_encode()
        self._width = width
        self.vocabulary_size = len(self._words.dictionary) + 1
        word_counts = word_lists.value_lengths().to_numpy()
        shingle_counts = np.maximum(word_counts - width + 1, 1) * (
            pc.binary_length(trimmed).to_numpy() > 0
        )
        self._bounds = lengths_to_offsets(shingle_counts)
        word_offsets = lengths_to_offsets(word_counts)
        shifts = np.repeat(word_offsets[:-1] - self._bounds[:-1], shingle_counts)
        self._starts = np.arange(len(shifts)) + shifts
        self._text_ends = np.repeat(word_offsets[1:], shingle_counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across batches."""
        words = self._words.dictionary.cast(pa.binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*words, b""]), np.uint64
        )
        hashes = np.zeros(len(self._starts), np.uint64)
        for column in self._columns():
            hashes = mix64(hashes + word_hashes[column])
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the shingles as small, collision-free integer ids."""
        shingle_ids, *columns = self._columns()
        for column in columns:
            pairs = shingle_ids.astype(np.int64) * self.vocabulary_size + column
            shingle_ids = pa.array(pairs).dictionary_encode().indices.to_numpy()
        return shingle_ids.astype(np.intp)

    def sets(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the distinct values for each text, given one value per shingle."""
        for start, stop in zip(self._bounds, self._bounds[1:]):
            sorted_values = np.sort(values[start:stop])
            yield sorted_values[run_starts(sorted_values)[:-1]]

    def _columns(self) -> Iterator[np.ndarray]:
        """Yield the word ids at each shingle position, padding past the end of a text."""
        word_ids = self._words.indices.to_numpy()
        pad_id = self.vocabulary_size - 1
        for positions in (self._starts + offset for offset in range(self._width)):
            yield np.where(
                positions < self._text_ends,
                word_ids.take(positions, mode="clip"),
                pad_id,
            )
