"""All segmentations of words into the pieces of a fixed vocabulary, as arrays.

A text is cut into units that no piece crosses: words with the blank before them,
and line feeds. The lattice of a set of distinct units has a node after each
character and an edge for each piece that fits there. ``forward`` sums over all
segmentations of every unit at once.
"""

from __future__ import annotations

import os
from array import array
from dataclasses import dataclass

import numpy as np

SPACE = "▁"
#: The unit for a literal U+2581 in a text; no other unit has it after its start.
LITERAL = "L" + SPACE
# Stands for it inside a lattice; no text can hold it.
_ALONE = "\ud800"


@dataclass(frozen=True)
class Pieces:
    """A SentencePiece vocabulary: each id's bytes, the ids of the 256 single bytes, and a
    trie of the ordinary pieces. The trie's ``moves`` are sorted (node, character) pairs
    that lead to the nodes ``targets``; ``ids`` has each node's piece, or -1."""

    values: list[bytes]
    byte_ids: np.ndarray
    moves: np.ndarray
    targets: np.ndarray
    ids: np.ndarray

    @staticmethod
    def load(path: str | None = None) -> Pieces:
        """Reads a model file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        )
        values = [b""] * model.get_piece_size()
        byte_ids = np.zeros(256, np.int64)
        moves: dict[int, int] = {}
        ids = [-1]
        for i in range(len(values)):
            if model.is_control(i) or model.is_unknown(i):
                continue
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                values[i] = bytes([int(piece[3:5], 16)])
                byte_ids[values[i][0]] = i
            elif SPACE not in piece[1:]:
                values[i] = piece.replace(SPACE, " ").encode()
                node = 0
                for char in piece:
                    node = moves.setdefault(node << 21 | ord(char), len(ids))
                    if node == len(ids):
                        ids.append(-1)
                ids[node] = i
        keys = np.array(sorted(moves), np.int64)
        return Pieces(values, byte_ids, keys, np.array([moves[k] for k in keys.tolist()]), np.array(ids))


def units(text: str) -> list[str]:
    """The units of ``text``, empty ones included; a blank is put before the text."""
    first, *rest = text.split(SPACE)
    out = _plain_units(SPACE + first)
    for part in rest:
        out.append(LITERAL)
        out += _plain_units(part)
    return out


def _plain_units(text: str) -> list[str]:
    return text.replace(" ", " " + SPACE).replace("\n", " \n ").split(" ")


class Lattice:
    """The lattice of distinct ``words``.

    Nodes are numbered word by word; ``last`` is each word's final node, or -1 for an
    empty word. Edges are sorted by the node they lead to: ``node``, ``before`` (-1: the
    word's start) and ``symbol``, a piece id, or ``len(pieces.values)`` + code point
    for a character that has no piece.
    """

    def __init__(self, words: list[str], pieces: Pieces):
        unknown = len(pieces.values)
        lengths = np.array([len(w) if w != LITERAL else 1 for w in words], np.int64)
        joined = "".join([w if w != LITERAL else _ALONE for w in words])
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        ends = np.cumsum(lengths)
        self.size = len(codes)
        self.last = np.where(lengths > 0, ends - 1, -1)
        self.depth = np.arange(self.size) - np.repeat(ends - lengths, lengths)
        room = np.repeat(ends, lengths)

        start = np.arange(self.size)
        at = np.zeros(self.size, np.int64)
        edges, single, reach = [], np.zeros(self.size, bool), 0
        while len(start):
            move = at << 21 | codes[start + reach]
            found = np.minimum(np.searchsorted(pieces.moves, move), len(pieces.moves) - 1)
            fits = pieces.moves[found] == move
            start, at = start[fits], pieces.targets[found[fits]]
            piece = pieces.ids[at]
            whole = piece >= 0
            edges.append((start[whole] + reach, start[whole], piece[whole]))
            if not reach:
                single[start[whole]] = True
            reach += 1
            more = start + reach < room[start]
            start, at = start[more], at[more]
        rare = np.flatnonzero(~single)
        code = np.where(codes[rare] == ord(_ALONE), ord(SPACE), codes[rare])
        edges.append((rare, rare, unknown + code))

        node, begin, symbol = (np.concatenate(x) for x in zip(*edges))
        order = np.argsort(node, kind="stable")
        self.node, begin, self.symbol = node[order], begin[order], symbol[order]
        self.before = np.where(self.depth[begin] > 0, begin - 1, -1)

    def forward(self, log_p: np.ndarray) -> np.ndarray:
        """For each node and column of ``log_p`` (edges x models), the log of the summed
        probability of all ways from the word's start to the node."""
        total = np.zeros((self.size + 1, log_p.shape[1]))  # the last row is the start
        by_depth = np.argsort(self.depth[self.node], kind="stable")
        bounds = np.searchsorted(self.depth[self.node][by_depth], np.arange(self.depth.max(initial=-1) + 2))
        for a, b in zip(bounds[:-1], bounds[1:]):
            edges = by_depth[a:b]
            nodes, first = np.unique(self.node[edges], return_index=True)
            total[nodes] = _log_sum(total[self.before[edges]] + log_p[edges], first)
        return total

    def backward(self, log_p: np.ndarray) -> np.ndarray:
        """For each node, the same from the node to the word's end."""
        total = np.full((self.size + 1, log_p.shape[1]), -np.inf)
        total[self.last[self.last >= 0]] = 0
        inner = np.flatnonzero(self.before >= 0)
        start = self.depth[self.before[inner]]
        inner = inner[np.lexsort((self.before[inner], -start))]
        start = self.depth[self.before[inner]]
        bounds = np.flatnonzero(np.diff(start, prepend=-1, append=-1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            edges = inner[a:b]
            nodes, first = np.unique(self.before[edges], return_index=True)
            total[nodes] = _log_sum(total[self.node[edges]] + log_p[edges], first)
        return total


def _log_sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    top = np.maximum.reduceat(values, first)
    top = np.where(np.isfinite(top), top, 0)
    each = np.repeat(top, np.diff(first, append=len(values)), axis=0)
    with np.errstate(divide="ignore"):
        return top + np.log(np.add.reduceat(np.exp(values - each), first))


def number_units(texts: list[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct units of ``texts``, the index of each unit in turn, and the number
    of units of each text."""
    seen: dict[str, int] = {}
    at = array("i")
    for own in texts:
        at.extend([seen.setdefault(u, len(seen)) for u in own])
    index = np.frombuffer(at, np.int32) if at else np.zeros(0, np.int32)
    return list(seen), index, np.array([len(own) for own in texts], np.int64)
