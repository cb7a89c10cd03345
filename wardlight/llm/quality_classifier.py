"""Score the quality of whole documents with a small byte-level convolutional network.

Each text is split into overlapping chunks. Learned filters are convolved over each chunk's byte embeddings
and max-pooled. The mean and maximum of those values across chunks feed a hidden layer and a probability
output. The maximum captures whether a pattern occurs at all, and the mean how much of the text contains it.

The network is trained on a bounded sample. Scoring is a single pass over the corpus, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import (
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    gather_windows,
)
from wardlight.llm.columns import column, make_text_udf
from wardlight.llm.texts import Texts
from wardlight.operators.partitioning import repartition_small_input
from wardlight.sources.scratch import freeze

# Symbol used to pad texts shorter than one chunk.
_PADDING_ID = 256
_CHUNKS_PER_BATCH = 8


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. Chunks must overlap enough that no filter window is lost at a chunk boundary."""

    chunk_bytes: int = 256
    overlap: int = 16
    embedding: int = 8
    filter_bytes: int = 5
    filters: int = 32
    hidden: int = 16

    def __post_init__(self):
        if not self.filter_bytes - 1 <= self.overlap < self.chunk_bytes:
            raise ValueError(
                "the overlap must span a filter, and be shorter than a chunk"
            )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample holds whole texts, up to ``max_documents`` and ``max_bytes`` in total."""

    max_documents: int = 3000
    max_bytes: int = 32 << 20
    steps: int = 400
    batch_documents: int = 32
    learning_rate: float = 0.01
    seed: int = 0


class ByteNetwork:
    """A byte-level CNN with its weights and forward and backward passes. Untrained, it scores every text 0.5."""

    def __init__(self, config: NetworkConfig = NetworkConfig(), seed: int = 0):
        rng = np.random.default_rng(seed)
        fan_in = config.filter_bytes * config.embedding
        weights = {
            "embedding": rng.standard_normal((_PADDING_ID + 1, config.embedding)),
            "filters": rng.standard_normal((config.filters, fan_in)) / np.sqrt(fan_in),
            # The maximum of many unit-variance activations is about 2, so this bias recenters it at zero.
            "filter_bias": np.full(config.filters, -2.0),
            "hidden": rng.standard_normal((2 * config.filters, config.hidden))
            / np.sqrt(2 * config.filters),
            "hidden_bias": np.zeros(config.hidden),
            "output": np.zeros(config.hidden),
            "output_bias": np.zeros(1),
        }
        self.shape = config
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def fit(
        self,
        texts: Texts,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ByteNetwork":
        """Minimize log loss with Adam on random mini-batches, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(config.seed)
        moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in self.weights.items()
        }
        for step in range(1, config.steps + 1 if len(texts) else 0):
            batch = rng.choice(
                len(texts), min(config.batch_documents, len(texts)), replace=False
            )
            lr = config.learning_rate * (1 - (step - 1) / config.steps)
            for name, gradient in self.gradients(
                texts.take(batch), labels[batch]
            ).items():
                mean, mean_square = moments[name]
                mean += 0.1 * (gradient - mean)
                mean_square += 0.01 * (gradient**2 - mean_square)
                self.weights[name] -= (
                    lr
                    * mean
                    / (1 - 0.9**step)
                    / (np.sqrt(mean_square / (1 - 0.99**step)) + 1e-8)
                )
        return self

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks, counts = self._chunks(texts)
        pooled = np.concatenate(
            [activations.max(axis=2).T for activations in self._responses(chunks)]
        )
        return self._head(pooled + self.weights["filter_bias"], counts)[-1]

    def gradients(self, texts: Texts, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean log loss with respect to each weight."""
        weights, (chunks, counts) = self.weights, self._chunks(texts)
        max_idx = np.concatenate(
            [activations.argmax(axis=2).T for activations in self._responses(chunks)]
        )

        # With max pooling, only each filter's argmax window in a chunk contributes to the output.
        symbols = chunks[
            np.arange(len(chunks))[:, None, None],
            max_idx[:, :, None] + np.arange(self.shape.filter_bytes),
        ]
        windows = weights["embedding"].take(symbols, axis=0).reshape(*max_idx.shape, -1)
        pooled = (
            np.einsum("cfi,fi->cf", windows, weights["filters"])
            + weights["filter_bias"]
        )
        features, hidden, probabilities = self._head(pooled, counts)

        grad_logits = ((probabilities - labels) / len(labels)).astype(hidden.dtype)
        grad_hidden = np.outer(grad_logits, weights["output"]) * (1 - hidden**2)
        grad_mean, grad_max = np.hsplit(grad_hidden @ weights["hidden"].T, 2)
        text_idx = get_parent_indices(counts)
        is_max = pooled == features[text_idx, self.shape.filters :]
        n_ties = np.add.reduceat(
            is_max, sizes_to_offsets(counts)[:-1], dtype=hidden.dtype
        )
        grad_pooled = (
            (grad_mean / counts[:, None])[text_idx]
            + is_max * (grad_max / n_ties)[text_idx]
        ).astype(hidden.dtype)
        grad_embedded = (grad_pooled[:, :, None] * weights["filters"]).reshape(
            -1, self.shape.embedding
        )
        return {
            "embedding": np.column_stack(
                [
                    np.bincount(symbols.ravel(), grad, _PADDING_ID + 1)
                    for grad in grad_embedded.T
                ]
            ),
            "filters": np.einsum("cf,cfi->fi", grad_pooled, windows),
            "filter_bias": grad_pooled.sum(axis=0),
            "hidden": features.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _chunks(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return all chunks as rows of symbols, and the count per text. A text's last chunk aligns with its end."""
        size = self.shape.chunk_bytes
        stride = self.shape.chunk_bytes - self.shape.overlap
        last_start = np.maximum(texts.sizes - size, 0)
        counts = -(-last_start // stride) + 1
        text_idx = get_parent_indices(counts)
        starts = texts.bounds[text_idx] + np.minimum(
            concat_ranges(0, counts) * stride, last_start[text_idx]
        )
        chunks = gather_windows(texts.data, starts, size).astype(np.int16)
        pad_idx = np.flatnonzero(texts.sizes[text_idx] < size)
        chunks[pad_idx] = np.where(
            np.arange(size) < texts.sizes[text_idx[pad_idx], None],
            chunks[pad_idx],
            _PADDING_ID,
        )
        return chunks, counts

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the convolution activations for each batch of chunks, with shape (filter, chunk, position)."""
        filters = self.weights["filters"]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = chunks[start : start + _CHUNKS_PER_BATCH]
            embedded = (
                self.weights["embedding"].take(batch, axis=0).reshape(len(batch), -1)
            )
            windows = np.lib.stride_tricks.sliding_window_view(
                embedded, filters.shape[1], axis=1
            )
            stacked = windows[:, :: self.shape.embedding].reshape(-1, filters.shape[1])
            yield (filters @ stacked.T).reshape(len(filters), len(batch), -1)

    def _head(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each text's features, hidden activations and probability from its pooled chunk activations."""
        offsets = sizes_to_offsets(counts)[:-1]
        means = (
            np.add.reduceat(pooled, offsets, dtype=np.float64) / counts[:, None]
        ).astype(pooled.dtype)
        features = np.hstack([means, np.maximum.reduceat(pooled, offsets)])
        hidden = np.tanh(
            features @ self.weights["hidden"] + self.weights["hidden_bias"]
        )
        logits = (hidden @ self.weights["output"] + self.weights["output_bias"]).astype(
            np.float64
        )
        return features, hidden, 0.5 + 0.5 * np.tanh(logits / 2)


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    training_config: TrainingConfig = TrainingConfig(),
    network_config: NetworkConfig = NetworkConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> ByteNetwork:
    """Train a network on documents labelled 0 or 1, using the text as the only feature.

    Sampling hashes the id, so it is independent of partitioning. Null ids, other label values and ids
    with conflicting labels are skipped, and duplicate rows count once. A null text is treated as empty.
    A text that would push the sample over ``max_bytes`` is excluded rather than truncated.
    """
    label = column(label_column).try_cast("double")
    valid_labels = (
        labels.filter(column(id_column).isNotNull() & label.isin(0.0, 1.0))
        .groupBy(column(id_column).alias("id"))
        .agg(F.avg(label).alias("label"))
        .filter(F.col("label").isin(0.0, 1.0))
        .withColumn("draw", F.xxhash64("id", F.lit(training_config.seed)))
    )
    sampled_labels = valid_labels.orderBy("draw").limit(training_config.max_documents)
    texts = documents.select(
        column(id_column).alias("id"),
        F.coalesce(column(text_column), F.lit("")).alias("text"),
    )
    sample = freeze(
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )

    remaining_bytes = training_config.max_bytes
    excluded_hashes = []
    for id_hash, size in sorted(
        sample.select("draw", F.octet_length("text")).collect()
    ):
        if size > remaining_bytes:
            excluded_hashes.append(id_hash)
        else:
            remaining_bytes -= size
    rows = sample.filter(~F.col("draw").isin(excluded_hashes)).toArrow().sort_by("draw")
    return ByteNetwork(network_config, training_config.seed).fit(
        Texts.of(rows["text"]), rows["label"].to_numpy(), training_config
    )


def score_documents(
    documents: DataFrame, network: ByteNetwork, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, replacing any existing column with that name.

    Texts are never truncated. A null text gets the same score as an empty one, and identical
    texts get the same score, up to single precision.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(network.probabilities(Texts.of(texts))), "double"
    )
    return repartition_small_input(documents).withColumn(
        "score", score_udf(column(text_column))
    )
