"""Build and search the lattice of all segmentations of words into SentencePiece pieces."""

import heapq
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from wardlight.llm.arrays import (
    sizes_to_offsets,
    count_per_segment,
    to_list_array,
    concat_ranges,
)
from wardlight.llm.texts import Texts

_SPACE_MARKER = "▁"

# Precedes each word in a lattice. It is outside the byte range, so no piece can span it.
_SEPARATOR_SYMBOL = 256

# Each byte of an unknown character scores this much below the rarest piece.
_FALLBACK_PENALTY = 10

# Scores are rounded to multiples of this so that their floating-point sums are exact.
_SCORE_STEP = 2.0**-20


class Vocabulary:
    """The piece bytes, scores and lookup trie of a SentencePiece model with byte fallback.

    A unigram model's scores are log probabilities and are used as is. A BPE model has only ranks,
    which are not additive along a path, so they are converted to log probabilities using Zipf's law.
    """

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(int(piece_id)) for piece_id in self.byte_ids):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot spell every text"
            )
        self.prefix = b" " if model.normalize("a").startswith(_SPACE_MARKER) else b""

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        id_to_bytes = {
            i: model.id_to_piece(i).replace(_SPACE_MARKER, " ").encode()
            for i in normal_ids
        }
        fallback = {
            int(piece_id): bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self.spellings = pa.array(
            [(id_to_bytes.get(i) or fallback.get(i, b"")) for i in range(len(model))]
        )

        scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
        if np.array_equal(scores, scores.round()):
            frequency = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(frequency / frequency.sum())
        self.scores = np.full(len(model), scores.min() - _FALLBACK_PENALTY)
        self.scores[normal_ids] = scores
        self.scores = (self.scores / _SCORE_STEP).round() * _SCORE_STEP

        # Flag the byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        self._joined[
            tuple(
                zip(
                    *{
                        pair
                        for piece in id_to_bytes.values()
                        for pair in pairwise(piece)
                    }
                )
            )
        ] = True

        # Build the trie. State 0 is the root, and transition n leads to state n + 1.
        transitions: dict[int, int] = {}
        self._piece_at = np.full(sum(map(len, id_to_bytes.values())) + 1, -1, np.int32)
        for piece_id, piece in id_to_bytes.items():
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 9 | byte, len(transitions) + 1)
            self._piece_at[state] = piece_id
        self._branches, self._piece_at = (
            pa.array(list(transitions), pa.int64()),
            self._piece_at[: len(transitions) + 1],
        )

    def separable(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that every segmentation splits."""
        return ~self._joined.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def matches(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield the start positions, length and ids of matching pieces, in order of increasing length."""
        states = np.zeros(len(starts), np.int64)
        for length in count(1):
            transition_idx = pc.index_in(
                states << 9 | symbols[length - 1 :].take(starts), self._branches
            )
            states = transition_idx.fill_null(-1).to_numpy().astype(np.int64) + 1
            active_idx = np.flatnonzero(states)
            if not len(active_idx):
                return
            starts = starts.take(active_idx)
            states = states.take(active_idx)
            pieces = self._piece_at.take(states)
            match_idx = np.flatnonzero(pieces >= 0)
            yield starts.take(match_idx), length, pieces.take(match_idx)


class Lattice:
    """The concatenated lattices of a batch of words, scored in a single forward Viterbi pass.

    A node is a position between bytes: word ``i`` spans ``origins[i]`` to ``ends[i]``. ``forward`` holds
    the best path score to each node from its word's origin, and ``runner_up`` holds the second best.
    """

    def __init__(self, words: Texts, vocabulary: Vocabulary):
        node_offsets = sizes_to_offsets(words.sizes + 1)
        self.origins = node_offsets[:-1]
        self.ends = node_offsets[1:] - 1
        source, target, piece = _build_edges(
            np.insert(words.data.astype(np.int16), words.bounds, _SEPARATOR_SYMBOL),
            vocabulary,
        )

        # Vectorize across words, processing one byte position at a time.
        depth = (
            concat_ranges(0, words.sizes + 1)
            .astype(np.min_scalar_type(words.sizes.max(initial=0)))
            .take(target)
        )
        order = np.argsort(depth, kind="stable")
        self._source = source.take(order)
        self._target = target.take(order)
        self._piece = piece.take(order)
        self._score = vocabulary.scores.take(self._piece)
        self.forward, self.runner_up = np.full((2, node_offsets[-1]), -np.inf)
        self.forward[self.origins] = 0
        self._best_edge = np.full(node_offsets[-1], -1)
        depth_offsets = sizes_to_offsets(np.bincount(depth)).tolist()
        for start, end in zip(depth_offsets, depth_offsets[1:]):
            self._relax(slice(start, end))

    def _relax(self, edges: slice) -> None:
        source = self._source[edges]
        target = self._target[edges]
        score = self._score[edges]
        edge_ids = np.arange(edges.start, edges.stop)
        path_scores = self.forward.take(source) + score
        np.maximum.at(self.forward, target, path_scores)
        np.maximum.at(
            self._best_edge,
            target,
            np.where(path_scores == self.forward.take(target), edge_ids, -1),
        )
        is_best = self._best_edge.take(target) == edge_ids
        np.maximum.at(
            self.runner_up,
            target,
            np.where(is_best, self.runner_up.take(source) + score, path_scores),
        )

    def best_paths(self) -> pa.ListArray:
        """Return the piece ids on each word's best path, breaking ties by the longer last piece."""
        on_path = np.zeros(len(self.forward), bool)
        nodes = self.ends
        while len(nodes := nodes[self._best_edge.take(nodes) >= 0]):
            on_path[nodes] = True
            nodes = self._source.take(self._best_edge.take(nodes))
        lengths = count_per_segment(on_path, np.append(self.origins, len(on_path)))
        return to_list_array(
            self._piece.take(self._best_edge[on_path]), sizes_to_offsets(lengths)
        )

    def ranked_paths(
        self, word_bounds: np.ndarray
    ) -> Iterator[Iterator[tuple[float, list[list[int]]]]]:
        """For each span in ``word_bounds``, yield an iterator of (score, pieces per word) paths, best first.

        Uses A* search backward from the end of the span. A node's forward score is an exact heuristic
        for the best remaining score, so complete paths are popped from the heap in order.
        """
        order = np.argsort(self._target, kind="stable")
        in_edge_offsets = sizes_to_offsets(
            np.bincount(self._target, minlength=len(self.forward))
        ).tolist()
        edges = list(
            zip(
                self._source[order].tolist(),
                self._piece[order].tolist(),
                self._score[order].tolist(),
            )
        )
        prefix_scores = np.append(0, np.cumsum(self.forward[self.ends]))
        forward = (
            self.forward + np.repeat(prefix_scores[:-1], self.ends - self.origins + 1)
        ).tolist()

        def search(origin: int, end: int) -> Iterator[tuple[float, list[list[int]]]]:
            # On equal scores, expand the path nearest the origin first, so ties never widen the search.
            tiebreaker = count()
            heap = [(-forward[end], end, -1, 0.0, None)]
            while heap:
                _, node, _, suffix_score, path = heapq.heappop(heap)
                if node == origin:
                    yield suffix_score, _path_to_word_pieces(path)
                    continue
                if in_edge_offsets[node] == in_edge_offsets[node + 1]:
                    node, path = node - 1, (None, path)
                for source, piece, score in edges[
                    in_edge_offsets[node] : in_edge_offsets[node + 1]
                ]:
                    total = suffix_score + score
                    heapq.heappush(
                        heap,
                        (
                            -total - forward[source],
                            source,
                            next(tiebreaker),
                            total,
                            (piece, path),
                        ),
                    )

        for start, end in zip(word_bounds[:-1], word_bounds[1:]):
            yield (
                search(int(self.origins[start]), int(self.ends[end - 1]))
                if end > start
                else iter(())
            )


def _build_edges(symbols: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Return each edge's source node, target node and piece, shortest first. Node ``n`` follows symbol ``n``."""
    is_char_start = symbols & 0xC0 != 0x80
    char_idx = np.cumsum(is_char_start)
    in_vocabulary = np.zeros(char_idx[-1] + 1, bool)
    edges = []
    for starts, length, pieces in vocabulary.matches(
        symbols, np.flatnonzero(is_char_start & (symbols != _SEPARATOR_SYMBOL))
    ):
        edges.append((starts - 1, starts + (length - 1), pieces))
        if length <= 4:
            first_char = char_idx.take(starts)
            in_vocabulary[
                first_char[first_char == char_idx[length - 1 :].take(starts)]
            ] = True
    unknown_idx = np.flatnonzero(
        ~in_vocabulary.take(char_idx) & (symbols != _SEPARATOR_SYMBOL)
    )
    fallback_edges = (
        unknown_idx - 1,
        unknown_idx,
        vocabulary.byte_ids.astype(np.int32)[symbols[unknown_idx]],
    )
    return tuple(map(np.concatenate, zip(fallback_edges, *edges)))


def _path_to_word_pieces(path: tuple | None) -> list[list[int]]:
    """Split a linked list of pieces into one list per word, using ``None`` as the word separator."""
    words: list[list[int]] = [[]]
    while path:
        piece, path = path
        if piece is None:
            words.append([])
        else:
            words[-1].append(piece)
    return words
