"""SentencePiece model parsing and Viterbi segmentation of words into pieces.

Normalization replaces each space with the boundary marker ``▁``. A *word* is a run of markers
plus the text up to the next marker. The best segmentation of a prefix is independent of the rest
of the word, so words are processed in sorted (depth-first trie) order, computing each node once.
"""

from __future__ import annotations

import math
import struct
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

WORD_BOUNDARY_MARKER = "▁"

# Piece type and model type enum values from the SentencePiece model format.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
# The unknown piece's surface form, and its penalty relative to the lowest-scoring piece.
_UNKNOWN_SURFACE, _UNKNOWN_PENALTY = " ⁇ ", 10.0

_MAX_CACHE_ENTRIES = 1 << 17


@dataclass(frozen=True)
class PieceModel:
    """Model data needed for encoding and decoding. ``surfaces`` maps each ID to its bytes."""

    serialized: bytes
    is_bpe: bool
    adds_prefix: bool
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    surfaces: list[bytes]

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized unigram or BPE model whose pieces do not cross word boundaries."""
        fields = list(_iter_protobuf_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        if trainer_spec.get(3, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        ids = {}
        scores = {}
        byte_ids = {}
        surfaces = []
        unknown_id = 0
        for piece_id, entry in enumerate(
            dict(_iter_protobuf_fields(v))
            for field_number, v in fields
            if field_number == 1
        ):
            piece = entry[1].decode()
            piece_type = entry.get(3, _NORMAL)
            if piece_type == _NORMAL and WORD_BOUNDARY_MARKER not in piece.lstrip(
                WORD_BOUNDARY_MARKER
            ):
                ids[piece], (scores[piece],) = piece_id, struct.unpack(
                    "<f", entry.get(2, bytes(4))
                )
                surfaces.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
            elif piece_type == _BYTE:
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = piece_id
            elif piece_type == _UNKNOWN:
                surfaces.append(_UNKNOWN_SURFACE.encode())
                unknown_id = piece_id
            elif piece_type == _CONTROL:
                surfaces.append(b"")
            else:
                raise ValueError(
                    f"the piece {piece!r} is user-defined, unused or spans words"
                )
        is_bpe = trainer_spec.get(3) == _BPE
        adds_prefix = bool(normalizer_spec.get(3, True))
        ordered_byte_ids = [byte_ids[byte] for byte in sorted(byte_ids)]
        return cls(
            serialized,
            is_bpe,
            adds_prefix,
            ids,
            scores,
            ordered_byte_ids,
            unknown_id,
            surfaces,
        )


# A lattice edge: (piece text, score, token IDs packed as 32-bit integers).
_Edge = tuple[str, float, bytes]
# The best path to a trie node: (score, last edge, backpointer to the preceding path).
_Path = tuple[float, _Edge, "_Path | None"]


class SharedPrefixViterbi:
    """Segment words into the same pieces as the reference SentencePiece encoder.

    For unigram models, the best path has the highest total score. BPE scores are merge ranks and
    cannot be meaningfully summed. Instead, a transition between two pieces is valid only if
    running BPE on their concatenation yields those same two pieces. Exactly one path to each node
    consists entirely of valid transitions.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._beginnings = {
            piece[:n] for piece in model.ids for n in range(len(piece))
        } | {""}
        self._unknown_score = min(model.scores.values(), default=0) - _UNKNOWN_PENALTY
        self._edge = lru_cache(_MAX_CACHE_ENTRIES)(self._as_edge)
        self._advance = lru_cache(_MAX_CACHE_ENTRIES)(self._match_endings)
        self._may_follow = lru_cache(_MAX_CACHE_ENTRIES)(self._survive_merging)

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word in sorted order, with its token IDs packed as 32-bit integers."""
        extend_path = self._extend_bpe if self._model.is_bpe else self._extend_unigram
        # Track the best path and partially matched suffix from the root to the current trie node.
        paths = [(0.0, ("", 0.0, b""), None)]
        suffixes = [""]
        prev_word = ""
        for word in sorted(words):
            prefix_len = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                prefix_len += 1
            del paths[prefix_len + 1 :], suffixes[prefix_len + 1 :]
            for char in word[prefix_len:]:
                suffix, edges = self._advance(suffixes[-1] + char)
                suffixes.append(suffix)
                paths.append(extend_path(paths, edges))
            prev_word = word
            yield word, self._trace_back(paths[-1])

    def _match_endings(self, text: str) -> tuple[str, list[_Edge]]:
        """Return the longest suffix that is a proper prefix of a piece, and the edges ending here.

        Edges are ordered longest first and always include one for the final character.
        """
        suffixes = [text[start:] for start in range(len(text) + 1)]
        edges = [
            self._edge(suffix)
            for suffix in suffixes
            if len(suffix) == 1 or suffix in self._model.ids
        ]
        return next(suffix for suffix in suffixes if suffix in self._beginnings), edges

    def _as_edge(self, piece: str) -> _Edge:
        model = self._model
        if piece in model.ids or not model.byte_ids:
            ids = [model.ids.get(piece, model.unknown_id)]
        else:
            ids = [model.byte_ids[byte] for byte in piece.encode()]
        return (
            piece,
            model.scores.get(piece, self._unknown_score),
            array("i", ids).tobytes(),
        )

    @staticmethod
    def _extend_unigram(paths: list[_Path], edges: list[_Edge]) -> _Path:
        best_path = None
        for edge in edges:
            prev_path = paths[-len(edge[0])]
            if best_path is None or prev_path[0] + edge[1] > best_path[0]:
                best_path = prev_path[0] + edge[1], edge, prev_path
        return best_path

    def _extend_bpe(self, paths: list[_Path], edges: list[_Edge]) -> _Path:
        for edge in edges[:-1]:
            prev_path = paths[-len(edge[0])]
            if self._may_follow(prev_path[1][0], edge[0]):
                return 0.0, edge, prev_path
        return 0.0, edges[-1], paths[-1]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE (best score first, leftmost on ties) reproduces these two pieces."""
        get_score = self._model.scores.get
        symbols = list(left + right)
        no_merge = -math.inf
        merge_scores = [get_score(a + b, no_merge) for a, b in pairwise(symbols)]
        n_left = len(left)
        while merge_scores and (best_score := max(merge_scores)) > no_merge:
            i = merge_scores.index(best_score)
            if i == n_left - 1:
                return False
            n_left -= i < n_left
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], no_merge)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], no_merge)
        return symbols[-1] == right

    def _trace_back(self, path: _Path) -> bytes:
        """Backtrack through a path and return its packed token IDs.

        Without byte fallback, consecutive unknown characters collapse into one unknown piece.
        """
        (_, edge, prev_path), reversed_ids, model = path, [b""], self._model
        while prev_path:
            if model.byte_ids or edge[0] in model.ids or edge[2] != reversed_ids[-1]:
                reversed_ids.append(edge[2])
            _, edge, prev_path = prev_path
        return b"".join(reversed_ids[::-1])


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) for each field in a Protocol Buffers message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 4 if wire_type == 5 else 8
            yield field_number, message[offset : offset + size]
            offset += size
