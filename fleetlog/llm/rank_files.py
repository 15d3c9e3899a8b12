"""Read byte-level BPE vocabularies from tiktoken rank files.

A rank file lists no merges: adjacent tokens merge if their concatenation is a token, lowest rank
first. When a token is formed, no earlier merge has crossed its boundaries, so its merge pair can
be recovered by running BPE on the token's own bytes until two parts remain.
"""

from base64 import b64decode
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

from fleetlog.llm.bpe import ByteBPE


def read_ranks(
    path: str | Path, special_tokens: Mapping[str, int] | None = None
) -> ByteBPE:
    """Read a local file with one base64 token and its rank per line. The rank is also the token id.

    The file doesn't specify pre-tokenization; the vocabulary must be compatible with ``pretokens``.
    """
    entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {b64decode(token): int(rank) for token, rank in entries}
    special_ids = {
        token.encode(): token_id for token, token_id in (special_tokens or {}).items()
    }
    if len({*ranks.values(), *special_ids.values()}) < len(ranks) + len(special_ids):
        raise ValueError(f"two tokens of {path} share an id")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    merged_tokens = sorted((token for token in ranks if len(token) > 1), key=ranks.get)
    return ByteBPE(
        ranks, [_find_last_merge(token, ranks) for token in merged_tokens], special_ids
    )


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[bytes, bytes]:
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pairs = (left + right for left, right in pairwise(parts))
        candidates = [
            (ranks[pair], index) for index, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            raise ValueError(f"no merges lead to the token {token!r}")
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts[0], parts[1]
