"""Token counts for every prefix of a byte string under byte-pair encoding (BPE).

Let ``last_token[i]`` be the last token of the prefix ending at byte i. That prefix has one more
token than the prefix ending just before ``last_token[i]``. Each entry is derived from earlier ones
by merging byte i leftward until no merge applies. Over the course of encoding, its left neighbours
are the chain of right halves of an earlier ``last_token`` entry. A merge with one of them applies
only if it ranks before the merge that would otherwise consume that half.
"""

import numpy as np
import pandas as pd

_N_BYTES = 256
_NO_MERGE = np.iinfo(np.int64).max
# Strings up to this length are vectorised, one byte position at a time. Longer ones are too rare
# to benefit.
_LOCK_STEP_BYTES = 48


class BpeMerges:
    """A BPE merge table. Token ids are assigned to the bytes first, then to each merge in order."""

    def __init__(self, pairs: list[tuple[bytes, bytes]]):
        tokens = [bytes([byte]) for byte in range(_N_BYTES)] + [a + b for a, b in pairs]
        token_to_id = {token: i for i, token in enumerate(tokens)}
        pair_ids = np.array(
            [(token_to_id[a], token_to_id[b]) for a, b in pairs], np.int64
        ).reshape(-1, 2)
        if (
            len(token_to_id) < len(tokens)
            or (pair_ids.T >= np.arange(_N_BYTES, len(tokens))).any()
        ):
            raise ValueError(
                "Each token must come from one merge of two earlier tokens"
            )
        self._pairs = pd.Index(pair_ids[:, 0] << 24 | pair_ids[:, 1])
        self._right_half = np.append(np.full(_N_BYTES, -1), pair_ids[:, 1])
        self._length = np.array([len(token) for token in tokens])

    def prefix_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of the prefix ending at each byte; ``offsets`` delimit strings."""
        last_token = data.astype(np.int64)
        counts = np.ones(len(data), np.int64)
        starts, sizes = offsets[:-1], np.diff(offsets)
        is_long = sizes > _LOCK_STEP_BYTES
        if is_long.any():
            self._count_one_by_one(data, counts, starts[is_long], sizes[is_long])
        starts, sizes = starts[~is_long], sizes[~is_long]
        for position in range(1, sizes.max(initial=0)):
            ends = active = starts[sizes > position] + position
            while len(active):
                tokens = last_token[active]
                merged = self._merge_leftward(
                    last_token[active - self._length[tokens]], tokens
                )
                last_token[active] = merged
                active = active[(merged != tokens) & (self._length[merged] <= position)]
            ends = ends[self._length[last_token[ends]] <= position]
            counts[ends] += counts[ends - self._length[last_token[ends]]]
        return counts

    def _merge_leftward(self, left: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Apply each token's earliest merge with ``left`` or one of its right halves, if any."""
        result = tokens.copy()
        indices = np.arange(len(tokens))
        rank_limit = _NO_MERGE
        while len(indices):
            merged = self._pairs.get_indexer(left << 24 | tokens) + _N_BYTES
            mergeable = np.flatnonzero((merged >= _N_BYTES) & (merged < rank_limit))
            result[indices[mergeable]] = merged[mergeable]
            pending = np.flatnonzero((left > tokens) & (left >= _N_BYTES))
            indices = indices[pending]
            tokens = tokens[pending]
            rank_limit = left[pending]
            left = self._right_half[rank_limit]
        return result

    def _count_one_by_one(
        self,
        data: np.ndarray,
        counts: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        merges = dict(zip(self._pairs.tolist(), range(_N_BYTES, len(self._length))))
        right_half = self._right_half.tolist()
        length = self._length.tolist()
        for start, size in zip(starts, sizes):
            last_token, token_counts = [], [0]
            for merged in data[start : start + size].tolist():
                token = None
                while merged != token and length[merged] <= len(last_token):
                    token = merged
                    left = last_token[-length[merged]]
                    rank_limit = _NO_MERGE
                    while left >= 0:
                        if (
                            candidate := merges.get(left << 24 | token, _NO_MERGE)
                        ) < rank_limit:
                            merged = candidate
                        left, rank_limit = right_half[left], left
                last_token.append(merged)
                token_counts.append(token_counts[-length[merged]] + 1)
            counts[start : start + size] = token_counts[1:]
