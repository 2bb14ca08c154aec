"""Batch byte-pair encoding of words using a depth-first trie traversal.

Removing the last token from a text's encoding gives the encoding of the remaining prefix. A prefix
can therefore be represented by its last token, computed from the last tokens of shorter prefixes.
That token is the trie node's state. It is computed once and reused by all words with that prefix.
"""

from array import array
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

_START = -1
_NO_MERGE_RANK = 2**62
_MAX_CACHED_PAIRS = 2**18


class MergeTable:
    """A BPE vocabulary and its ranked merges, each of which creates a new token from earlier ones.

    If ``end_suffix`` is set, it is appended to a word's last character to form a distinct symbol.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_suffix: str = "",
    ) -> None:
        self._vocabulary = vocabulary
        self._end_suffix = end_suffix
        self._size = max(vocabulary.values()) + 1
        self._rank = [-1] * self._size
        self._width = [1] * self._size
        self._right = [_START] * self._size
        self._merged: dict[int, int] = {}
        self._grown: dict[int, int] = {}
        seen = set()
        for rank, (left_text, right_text) in enumerate(merges):
            left = vocabulary[left_text]
            right = vocabulary[right_text]
            token = vocabulary[left_text + right_text]
            if token in seen:
                raise ValueError(
                    f"merge {rank} makes a token that an earlier merge has or needs"
                )
            seen.update((left, right, token))
            self._rank[token], self._right[token] = rank, right
            self._width[token] = self._width[left] + self._width[right]
            self._merged[left * self._size + right] = token

    def encode_words(self, words: Sequence[str]) -> pa.LargeListArray:
        """Return the token ids of each word. An out-of-vocabulary character raises ``KeyError``.

        Sorted order visits the trie's leaves from left to right. Each word is inserted by
        backtracking to its common prefix with the previous word and descending from there, so only
        the current path from the root is kept in memory.
        """
        order = sorted(range(len(words)), key=words.__getitem__)
        vocabulary, widths = self._vocabulary, self._width
        ids, offsets = array("i"), array("q", [0])
        path, states = "", [_START]
        for word in map(words.__getitem__, order):
            prefix = word[:-1]
            while not prefix.startswith(path):
                path = path[:-1]
            del states[len(path) + 1 :]
            for character in prefix[len(path) :]:
                states.append(self._last_token(states, vocabulary[character]))
            path = prefix

            token = self._last_token(states, vocabulary[word[-1] + self._end_suffix])
            reversed_ids, depth = [], len(word)
            while token != _START:
                reversed_ids.append(token)
                depth -= widths[token]
                token = states[depth]
            ids.extend(reversed(reversed_ids))
            offsets.append(len(ids))
        encoded = pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
        return encoded.take(np.argsort(order))

    def _last_token(self, states: list[int], symbol: int) -> int:
        """Return the last token after appending ``symbol`` to the prefix described by ``states``.

        Starting from the symbol, the token is extended leftwards while a merge applies across its
        boundary with the previous token. The first such merge consumes the whole token, because
        nothing follows it.
        """
        token, depth = symbol, len(states)
        while (prev_token := states[depth - self._width[token]]) != _START:
            pair_key = prev_token * self._size + token
            extended = self._grown.get(pair_key)
            if extended is None:
                if len(self._grown) >= _MAX_CACHED_PAIRS:
                    self._grown.clear()
                extended = self._grown[pair_key] = self._grow(prev_token, token)
            if extended == token:
                break
            token = extended
        return token

    def _grow(self, prev_token: int, token: int) -> int:
        """Merge ``token`` with a suffix of ``prev_token``, or return it as is if no merge applies.

        Each suffix token of ``prev_token`` is available only until it is merged into a longer one.
        On a rank tie, that merge takes precedence because it is further left.
        """
        extended = token
        suffix = prev_token
        rank_limit = _NO_MERGE_RANK
        while suffix != _START:
            merged = self._merged.get(suffix * self._size + token)
            if merged is not None and self._rank[merged] < rank_limit:
                extended = merged
            suffix, rank_limit = self._right[suffix], self._rank[suffix]
        return extended
