"""Byte-level BPE that tokenizes greedily and falls back to exact merging where needed.

Two tokens are *compatible* if BPE encodes their concatenated bytes as that same pair. A token
sequence is a valid BPE encoding if and only if all adjacent pairs are compatible (Berglund and van
der Merwe, "Formalizing BPE tokenization", 2023). The encoder therefore proposes longest matches,
validates each adjacent pair, and applies merges in rank order only to words that fail validation.
"""

import heapq
import json
import re
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from fleetlog.llm import arrays
from fleetlog.llm.pretokens import word_starts
from fleetlog.llm.tokens import Tokenizer, Tokens

# Sentinel rank for pairs with no merge rule.
_NO_MERGE_RANK = np.iinfo(np.int32).max
# Maximum word length in bytes for vectorized merging. Also the chunk size for greedy matching.
_SHORT_WORD_THRESHOLD = 256

# Supported tokenizer file settings, by section.
_SUPPORTED_CONFIG = {
    "model": {"type": "BPE"},
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    },
    "decoder": {"type": "ByteLevel"},
}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class ByteBPE(Tokenizer):
    """BPE tokenizer built from a vocabulary with all 256 bytes, ordered merges and special tokens."""

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int] | None = None,
    ) -> None:
        self._special = dict(special_tokens or {})
        entries = [*vocabulary.items(), *self._special.items()]
        id_to_token = {token_id: token for token, token_id in entries}
        super().__init__(
            [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)]
        )
        self._byte_ids = np.array(
            [vocabulary[bytes([byte])] for byte in range(256)], np.int32
        )

        merge_rules = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges
        ]
        left, right, self._made = np.array(merge_rules, np.int32).reshape(-1, 3).T
        pair_keys = self._pair(left, right)
        if len(np.unique(pair_keys)) < len(pair_keys):
            raise ValueError("a pair is merged at more than one rank")
        ranks = np.arange(len(merges), dtype=np.int32)
        self._ranks = arrays.IntMap(pair_keys, ranks, _NO_MERGE_RANK)

        # Rank and operands of the first merge that produces each token. Single bytes have rank -1.
        self._born, self._left, self._right = np.full(
            (3, len(self.lengths)), -1, np.int32
        )
        ids, first = np.unique(self._made, return_index=True)
        self._born[ids], self._left[ids], self._right[ids] = (
            first,
            left[first],
            right[first],
        )
        self._children, self._token_at = _build_trie(
            {id_to_token[i]: i for i in self._proposable(ids)}
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBPE":
        """Load a local Hugging Face ``tokenizers`` JSON file, ignoring truncation and padding."""
        config = json.loads(Path(path).read_bytes())
        _check_supported(config, path)
        byte_decoder = unicode_to_bytes()

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        entries = config["model"]["vocab"].items()
        raw_merges = config["model"]["merges"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        return cls(
            {
                to_bytes(token): token_id
                for token, token_id in entries
                if token not in special_tokens
            },
            [(to_bytes(left), to_bytes(right)) for left, right in merges],
            {
                content.encode(): token_id
                for content, token_id in special_tokens.items()
            },
        )

    def encode(self, texts: pa.Array, match_special: bool = False) -> Tokens:
        """Encode texts, mapping special token strings to their ids if ``match_special`` is set."""
        data, offsets = arrays.flatten(texts)
        matches = list(self._special_places(data, offsets)) if match_special else []
        starts, ends, special_ids = np.array(matches, np.int64).reshape(-1, 3).T
        boundaries = np.unique(np.concatenate([offsets, starts, ends]))
        parts = self._encode_by_word(data, boundaries, word_starts(data, boundaries))
        if matches:
            indices = np.arange(len(boundaries) - 1)
            indices[np.searchsorted(boundaries, starts)] = len(indices) + np.arange(
                len(matches)
            )
            parts = parts.followed_by(
                Tokens(special_ids, np.arange(len(matches) + 1))
            ).take(indices)
        return Tokens(parts.ids, parts.offsets[np.searchsorted(boundaries, offsets)])

    def encode_words(self, words: pa.Array) -> Tokens:
        """Encode words greedily, then re-encode those that fail validation with exact BPE."""
        data, offsets = arrays.flatten(words)
        token_ids = self.propose(data, offsets)
        invalid_words = self.failing_words(token_ids, offsets)
        starts = offsets[invalid_words]
        lengths = np.diff(offsets)[invalid_words]
        widths = np.maximum(2 ** np.ceil(np.log2(lengths)).astype(int), 8)
        for width in np.unique(widths[lengths <= _SHORT_WORD_THRESHOLD]):
            self._merge_short(
                data, starts[widths == width], lengths[widths == width], token_ids
            )
        for word_idx in invalid_words[lengths > _SHORT_WORD_THRESHOLD]:
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            token_ids[span] = self._merge_long(data[span])
        positions = np.flatnonzero(token_ids >= 0)
        return Tokens(token_ids[positions], np.searchsorted(positions, offsets))

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize words by longest match and return the token id starting at each byte, or -1."""
        word_idx, chunk_idx = arrays.enumerate_runs(
            -(-np.diff(offsets) // _SHORT_WORD_THRESHOLD)
        )
        positions = offsets[word_idx] + chunk_idx * _SHORT_WORD_THRESHOLD
        ends = np.minimum(positions + _SHORT_WORD_THRESHOLD, offsets[word_idx + 1])
        token_ids = np.full(len(data), -1, np.int32)
        while len(positions):
            token_ids[positions] = match_ids = self._longest_at(data, positions, ends)
            positions = positions + self.lengths[match_ids]
            positions, ends = positions[positions < ends], ends[positions < ends]
        return token_ids

    def failing_words(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words with an incompatible pair of adjacent candidate tokens."""
        positions = np.flatnonzero(token_ids >= 0)
        word_idx = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(positions, offsets))
        )
        pair_idx = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        is_valid = self.compatible(
            token_ids[positions[pair_idx]], token_ids[positions[pair_idx + 1]]
        )
        return np.flatnonzero(np.bincount(word_idx[pair_idx[~is_valid]]))

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each candidate token pair is the BPE encoding of its concatenated bytes."""
        return (
            self._ranks[self._pair(left, right)] == _NO_MERGE_RANK
        ) & self._grow_apart(left, right)

    def _grow_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether both tokens are fully formed before any merge crosses their boundary.

        Merges are undone in reverse order. At each step, the pair spanning the boundary must not
        have a lower rank than the undone merge. Ties go to the leftmost pair.
        """
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            left_rank = self._born[left]
            right_rank = self._born[right]
            split_left = left_rank > right_rank
            rank_limit = np.where(split_left, left_rank, right_rank + 1)
            left = np.where(split_left, self._right[left], left)
            right = np.where(split_left, right, self._left[right])
            # Two single bytes have no merge to undo, so the right token becomes -1.
            undone = np.flatnonzero(right >= 0)
            crosses_boundary = (
                self._ranks[self._pair(left[undone], right[undone])]
                < rank_limit[undone]
            )
            is_separate[pending[undone[crosses_boundary]]] = False
            unresolved = undone[~crosses_boundary]
            left = left[unresolved]
            right = right[unresolved]
            pending = pending[unresolved]
        return is_separate

    def _proposable(self, merged_ids: np.ndarray) -> list[int]:
        """Return tokens that BPE rebuilds from their bytes via their first merge, in rank order.

        The compatibility check is valid for these tokens. All others are left to exact merging.
        """
        left = self._left[merged_ids]
        right = self._right[merged_ids]
        in_order = self._born[merged_ids] > np.maximum(
            self._born[left], self._born[right]
        )
        is_valid = in_order & self._grow_apart(left, right)
        eligible = np.zeros(len(self.lengths), bool)
        eligible[self._byte_ids] = True
        while (
            to_add := is_valid
            & eligible[left]
            & eligible[right]
            & ~eligible[merged_ids]
        ).any():
            eligible[merged_ids[to_add]] = True
        return np.flatnonzero(eligible).tolist()

    def _longest_at(
        self, data: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        match_ids = self._byte_ids[data[positions]]
        active = np.arange(len(positions))
        nodes = data[positions].astype(np.int64)
        depth = 1
        while len(active):
            can_extend = (nodes >= 0) & (positions[active] + depth < ends[active])
            active = active[can_extend]
            nodes = self._children[
                nodes[can_extend] * 256 + data[positions[active] + depth]
            ]
            tokens = self._token_at[nodes]
            match_ids[active[tokens >= 0]] = tokens[tokens >= 0]
            depth += 1
        return match_ids

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, out: np.ndarray
    ) -> None:
        """Encode words into ``out``, using one row per word and one merge per row per iteration."""
        # A trailing padding column separates each row from the next in the flattened array.
        columns = np.arange(lengths.max() + 1)
        flat_idx = np.flatnonzero(columns < lengths[:, None])
        positions = arrays.concatenated_ranges(starts, lengths)
        tokens = np.full(len(starts) * len(columns), -1, np.int32)
        tokens[flat_idx] = self._byte_ids[data[positions]]
        ranks = np.full(len(tokens), _NO_MERGE_RANK, np.int32)
        prev_pos = np.arange(-1, len(tokens) - 1)

        def update_ranks(left: np.ndarray, right: np.ndarray) -> None:
            valid = (tokens[left] >= 0) & (tokens[right] >= 0)
            ranks[left[valid]] = self._ranks[
                self._pair(tokens[left[valid]], tokens[right[valid]])
            ]

        update_ranks(flat_idx, flat_idx + 1)
        rows = np.arange(len(starts))
        while len(rows):
            best = rows * len(columns) + ranks.reshape(-1, len(columns))[rows].argmin(
                axis=1
            )
            rows = rows[ranks[best] != _NO_MERGE_RANK]
            best = best[ranks[best] != _NO_MERGE_RANK]
            right_pos = best + self.lengths[tokens[best]]
            next_pos = right_pos + self.lengths[tokens[right_pos]]
            tokens[best], tokens[right_pos] = self._made[ranks[best]], -1
            ranks[best], ranks[right_pos], prev_pos[next_pos] = (
                _NO_MERGE_RANK,
                _NO_MERGE_RANK,
                best,
            )
            update_ranks(prev_pos[best], best)
            update_ranks(best, next_pos)
        out[positions] = tokens[flat_idx]

    def _merge_long(self, word: np.ndarray) -> np.ndarray:
        """Encode one word in O(n log n) and return the token id starting at each byte, or -1."""
        tokens = np.append(self._byte_ids[word], -1)
        prev_pos = list(range(-1, len(word)))
        initial_ranks = self._ranks[self._pair(tokens[:-2], tokens[1:-1])]
        ranks = [*initial_ranks.tolist(), _NO_MERGE_RANK, _NO_MERGE_RANK]
        tokens = tokens.tolist()
        heap = sorted(
            rank << 32 | pos for pos, rank in enumerate(ranks) if rank != _NO_MERGE_RANK
        )
        while heap:
            rank, best = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[best] != rank:
                continue
            right_pos = best + self.lengths.item(tokens[best])
            next_pos = right_pos + self.lengths.item(tokens[right_pos])
            tokens[best], tokens[right_pos] = self._made.item(rank), -1
            ranks[best], ranks[right_pos], prev_pos[next_pos] = (
                _NO_MERGE_RANK,
                _NO_MERGE_RANK,
                best,
            )
            for left, right in ((prev_pos[best], best), (best, next_pos)):
                if tokens[left] >= 0 and tokens[right] >= 0:
                    ranks[left] = self._ranks.get(
                        tokens[left] * len(self.lengths) + tokens[right]
                    )
                    if ranks[left] != _NO_MERGE_RANK:
                        heapq.heappush(heap, ranks[left] << 32 | left)
        return np.array(tokens[:-1])

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self.lengths) + right

    def _special_places(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield ``(start, end, id)`` for each leftmost-longest special token match in each text."""
        longest_first = sorted(self._special, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        for start, end in (
            zip(offsets[:-1], offsets[1:], strict=True) if self._special else ()
        ):
            for match in pattern.finditer(data.data, start, end):
                yield *match.span(), self._special[bytes(match[0])]


def _build_trie(tokens: Mapping[bytes, int]) -> tuple[arrays.IntMap, np.ndarray]:
    """Return transitions keyed by ``node * 256 + byte`` and token ids by node (-1 is the dead state)."""
    nodes = {bytes([byte]): byte for byte in range(256)}
    for token in tokens:
        for length in range(2, len(token) + 1):
            nodes.setdefault(token[:length], len(nodes))
    edge_keys = [
        nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if len(prefix) > 1
    ]
    children = arrays.IntMap(
        np.array(edge_keys, np.int64), np.arange(256, len(nodes)), -1
    )
    return children, np.array(
        [*(tokens.get(prefix, -1) for prefix in nodes), -1], np.int32
    )


def unicode_to_bytes() -> dict[int, int]:
    """Map placeholder code points (U+0100 onward) to bytes. Visible Latin-1 needs no mapping."""
    invisible_bytes = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(enumerate(invisible_bytes, 0x100))


def _check_supported(config: dict, path: str | Path) -> None:
    supported = all(
        (config.get(key) or {}).items() >= expected.items()
        for key, expected in _SUPPORTED_CONFIG.items()
    )
    unsupported = [
        config.get("normalizer"),
        *map(config["model"].get, _UNSUPPORTED_OPTIONS),
    ]
    for token in config["added_tokens"]:
        unsupported += [
            not token["special"],
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
        ]
    if not supported or any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
