"""Encode texts as their n-best SentencePiece segmentations (Kudo, 2018), and decode token ids.

Texts are split into words at byte boundaries that no piece can span, such as before a space. A text's
lattice is then the concatenation of its word lattices, and each distinct word is segmented once per
batch. The n-best paths can differ from the best path only in the n - 1 words with the smallest score
margin between their best and second-best paths, so only those words are searched. Alternatives are
stored as edits to the best path, which keeps the output close to the size of a single segmentation.

These are the most probable segmentations under the model's scores. For a BPE model they can differ
from the result of greedy merging, though they decode to the same text.
"""

import os
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import sizes_to_offsets, to_list_array, to_struct_array
from wardlight.llm.columns import column, make_text_udf, with_struct_fields
from wardlight.llm.piece_lattice import Lattice, Vocabulary
from wardlight.llm.texts import Texts
from wardlight.operators.partitioning import repartition_small_input

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_EDIT_TYPE = pa.struct(
    [("start", pa.int32()), ("replaced", pa.int32()), ("ids", pa.list_(pa.int32()))]
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT_TYPE))])
)
_ENCODED_FIELD_TYPES = {
    "ids": "array<int>",
    "score": "double",
    "alternatives": "array<struct<score: double, edits: array<struct<start: int, replaced: int, ids: array<int>>>>>",
    "round_trip": "boolean",
}


class SentencePieceTokenizer:
    """Tokenizer backed by a SentencePiece model file, loaded from ``TOKENIZER_DIR`` by default.

    The file is read on the driver and its vocabulary is serialised with the tasks. Texts are not
    normalised, so decoding is lossless.
    """

    def __init__(self, model_path: str | None = None):
        self.vocabulary = Vocabulary(
            model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )

    def encode(
        self, documents: DataFrame, n_best: int = 4, *, text_column: str = "text"
    ) -> DataFrame:
        """Tokenize each document and add the following columns, overwriting any with the same name.

        - ``ids`` and ``score``: the best segmentation and its log probability.
        - ``alternatives``: up to ``n_best - 1`` other segmentations, best first. Each has a
          ``score`` and ``edits`` to the best segmentation, for use with ``apply_edits``.
        - ``round_trip``: whether decoding ``ids`` reproduces the text.

        A null or empty text has no ids, a score of zero and no alternatives. Texts are never
        truncated. Ties are broken deterministically, so duplicate texts get identical results.
        """
        if n_best < 1:
            raise ValueError("n_best must be at least 1")
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _ENCODED_FIELD_TYPES.items()
        )
        encode_udf = make_text_udf(
            lambda texts: self.encode_batch(texts, n_best), schema, 2 << 20
        )
        return with_struct_fields(
            repartition_small_input(documents),
            encode_udf(column(text_column)),
            _ENCODED_FIELD_TYPES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, returning null for a null array.

        Control, null and unknown ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
        """

        def decode(batch: pa.Array) -> pa.Array:
            texts = [
                text.decode(errors="replace")
                for text in self.decode_batch(batch).to_pylist()
            ]
            return pc.if_else(batch.is_valid(), pa.array(texts, pa.string()), None)

        return F.arrow_udf(decode, "string")(ids)

    def encode_batch(self, batch: pa.Array, n_best: int) -> pa.StructArray:
        """Compute the output columns of ``encode`` for a batch of texts."""
        texts = Texts.of(batch)
        words, word_offsets = self._words(texts)
        encoded = words.to_arrow().dictionary_encode()
        lattice = Lattice(Texts.of(encoded.dictionary), self.vocabulary)
        word_codes = encoded.indices.to_numpy()

        paths = lattice.best_paths().take(word_codes)
        ids = to_list_array(paths.values, paths.offsets.to_numpy()[word_offsets])
        best_scores = lattice.forward[lattice.ends]
        second_best_scores = lattice.runner_up[lattice.ends]
        scores = np.diff(np.append(0, np.cumsum(best_scores[word_codes]))[word_offsets])
        margins = (best_scores - second_best_scores)[word_codes]
        return to_struct_array(
            ids=ids,
            score=scores,
            alternatives=self._alternatives(
                words, word_offsets, paths, margins, scores, n_best
            ),
            round_trip=pc.equal(self.decode_batch(ids), texts.to_arrow()),
        )

    def decode_batch(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each list of token ids to bytes."""
        piece_bytes = self.vocabulary.spellings
        flat_ids = ids.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(piece_bytes))
        )
        pieces = Texts.of(piece_bytes.take(pc.if_else(in_vocabulary, flat_ids, None)))
        texts = Texts(
            pieces.data,
            pieces.bounds[
                sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        prefix_mask = np.zeros(len(texts.data), bool)
        if self.vocabulary.prefix:
            starts = texts.bounds[:-1][texts.sizes > 0]
            prefix_mask[starts] = texts.data[starts] == ord(" ")
        return texts.without(prefix_mask).to_arrow()

    def _words(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """Prepend the model's prefix and split the texts. Return the words and each text's word offset."""
        prefix_sizes = (texts.sizes > 0) * len(self.vocabulary.prefix)
        data = np.insert(texts.data, texts.bounds[:-1][prefix_sizes > 0], ord(" "))
        text_offsets = sizes_to_offsets(texts.sizes + prefix_sizes)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.vocabulary.separable(data)
        is_boundary[text_offsets] = True
        words = Texts(data, np.flatnonzero(is_boundary))
        return words, np.searchsorted(words.bounds, text_offsets)

    def _alternatives(
        self,
        words: Texts,
        word_offsets: np.ndarray,
        paths: pa.ListArray,
        margins: np.ndarray,
        scores: np.ndarray,
        n_best: int,
    ) -> pa.ListArray:
        candidates_per_text = [
            start + np.sort(np.argsort(margins[start:end], kind="stable")[: n_best - 1])
            for start, end in zip(word_offsets[:-1], word_offsets[1:])
        ]
        candidates = np.concatenate(candidates_per_text)
        counts = np.array([len(indices) for indices in candidates_per_text])
        token_offsets = paths.offsets.to_numpy()
        offsets = sizes_to_offsets(counts)
        token_starts = (
            token_offsets[candidates]
            - np.repeat(token_offsets[word_offsets[:-1]], counts)
        ).tolist()
        best_pieces = paths.take(candidates).to_pylist()
        lattice = Lattice(words.take(candidates), self.vocabulary)
        base_scores = scores - np.diff(
            np.append(0, np.cumsum(lattice.forward[lattice.ends]))[offsets]
        )

        rows = []
        for start, end, base_score, ranked_paths in zip(
            offsets[:-1],
            offsets[1:],
            base_scores.tolist(),
            lattice.ranked_paths(offsets),
        ):
            best_spans = list(zip(token_starts[start:end], best_pieces[start:end]))
            alternatives = (
                (
                    base_score + score,
                    [
                        (pos, len(old), new)
                        for (pos, old), new in zip(best_spans, pieces)
                        if new != old
                    ],
                )
                for score, pieces in ranked_paths
            )
            rows.append(
                list(
                    islice(
                        (alternative for alternative in alternatives if alternative[1]),
                        n_best - 1,
                    )
                )
            )
        return pa.array(rows, _ALTERNATIVES_TYPE)


def apply_edits(ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative's token ids. Each edit substitutes its ``ids`` for ``replaced`` tokens at ``start``."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["start"] + edit["replaced"] + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(edits), ids, apply_edit)
