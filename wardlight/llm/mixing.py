"""Mix a corpus to target token shares by iterative proportional fitting (Deming and Stephan, 1940).

Tokens are summed per cell: a combination of values of the target columns, such as source, language and topic.
Raking rescales the cells' sampling rates to match each dimension's shares in turn, until the rates converge.
Each document is then sampled at its cell's rate. All steps are DataFrame operations, fitting uses only
the cell totals, and the texts are not shuffled. When there are too many cells for one task, for example
when every web host is a source, they are never repartitioned by language or topic.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.columns import column, unique_column_name
from wardlight.llm.texts import WORD_PATTERN
from wardlight.operators.partitioning import size_aware_join, repartition_small_input
from wardlight.sources.scratch import freeze, materialize_with_stats

_ITERATIONS_PER_CHECKPOINT = 4
_DEVIATION_WARNING_THRESHOLD = 0.01
_TOPIC_WORD_BYTES = 6

_log = logging.getLogger(__name__)

# Adds a ``marginal`` column: the sum of an amount over all cells with the same value in a dimension.
_AddMarginal = Callable[[DataFrame, str, Column], DataFrame]


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to the current shares raised to ``exponent``: 1 is unchanged, 0 is uniform."""

    exponent: float


@dataclass(frozen=True)
class Mixture:
    """A sample of ``token_share`` of the corpus's tokens, with the given marginals.

    ``targets`` maps column names to a ``TemperedTarget`` or to a weight per value. Weights are normalized
    over the values present in the data, and values without a weight are not sampled. Sampling rates are
    capped at ``max_epochs``, so by default no document is repeated. If that cap or empty cells make a
    target infeasible, the last fit is used and a warning is logged. Up to ``cells_per_task`` cells
    are raked in a single task, which avoids shuffles and gives the same rates.
    """

    targets: Mapping[str, TemperedTarget | Mapping[object, float]]
    token_share: float = 0.5
    max_epochs: float = 1.0
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 60
    cells_per_task: int = 200_000

    def __post_init__(self):
        explicit_targets = [
            target for target in self.targets.values() if isinstance(target, Mapping)
        ]
        weights = [weight for target in explicit_targets for weight in target.values()]
        if not self.targets or min(self.token_share, self.max_epochs, *weights) < 0:
            raise ValueError(
                "a mixture needs a target, and no weight, share or rate may be negative"
            )

    def sample(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        tokens_column: str = "n_tokens",
    ) -> DataFrame:
        """Return the sampled rows, adding or replacing the columns ``rate`` and ``copy`` (zero-based).

        Sampling hashes the seed and the id, so it is deterministic across retries and repartitioning.
        Duplicate rows are kept or dropped together, as are a cell's rows with a null id. Null is treated
        as a regular value in target columns. Rows with a zero or null token count are never sampled.
        """
        rows = documents.select(F.struct("*").alias("row"), self._cell())
        rates = self.rates(documents, tokens_column=tokens_column).select(
            "cell", "rate"
        )
        uniform_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), F.col("row")[id_column]), 11
        ) / float(1 << 53)
        n_copies = F.when(
            F.col("row")[tokens_column] > 0,
            F.ceil(F.col("rate") - uniform_hash).cast("int"),
        )
        sampled = size_aware_join(rows, rates, ["cell"], "inner").select(
            "row", F.posexplode(F.array_repeat("rate", n_copies)).alias("copy", "rate")
        )
        row = (
            F.col("row")
            .withField("rate", F.col("rate"))
            .withField("copy", F.col("copy"))
        )
        return sampled.select(row.alias("row")).select("row.*")

    def rates(
        self, documents: DataFrame, *, tokens_column: str = "n_tokens"
    ) -> DataFrame:
        """Return each ``cell`` (a struct of the target columns) with its ``tokens`` and calibrated ``rate``."""
        tokens = F.sum(F.greatest(column(tokens_column), F.lit(0))).alias("tokens")
        cells = freeze(documents.groupBy(self._cell()).agg(tokens).filter("tokens > 0"))
        add_marginal = (
            _add_marginal_by_window
            if cells.count() <= self.cells_per_task
            else _add_marginal_by_join
        )
        cells = self._with_goals(cells, add_marginal).withColumn(
            "weight", F.lit(float(self.token_share))
        )

        for _ in range(0, self.max_sweeps, _ITERATIONS_PER_CHECKPOINT):
            cells = freeze(
                self._rake(cells.withColumn("before", self._rate()), add_marginal)
            )
            max_delta = (
                cells.agg(F.max(F.abs(self._rate() - F.col("before")))).first()[0] or 0
            )
            if max_delta <= self.tolerance * self.token_share:
                break
        self._report_misses(cells, add_marginal)
        return cells.select("cell", "tokens", self._rate().alias("rate"))

    def _cell(self) -> Column:
        return F.struct(*map(column, self.targets)).alias("cell")

    def _rate(self) -> Column:
        return F.least("weight", F.lit(float(self.max_epochs)))

    def _with_goals(self, cells: DataFrame, add_marginal: _AddMarginal) -> DataFrame:
        """Add ``goals``: the target token count for the cell's value in each dimension."""
        tokens, weighted = F.col("tokens"), cells
        for dim, (name, target) in enumerate(self.targets.items()):
            new_columns = {
                f"weight{dim}": _target_weight(name, target),
                f"present{dim}": F.col("marginal"),
            }
            weighted = add_marginal(weighted, name, tokens).withColumns(new_columns)
        weights = [F.col(f"weight{dim}") for dim in range(len(self.targets))]

        # Prorate each value's weight across its cells so that the value is counted once.
        sums = [
            F.sum(weight * tokens / F.col(f"present{dim}"))
            for dim, weight in enumerate(weights)
        ]
        total, *scales = (
            value or 0 for value in weighted.agg(F.sum(tokens), *sums).first()
        )
        goals = [
            weight * (scale and self.token_share * total / scale)
            for weight, scale in zip(weights, scales)
        ]
        return weighted.select(*cells.columns, F.array(*goals).alias("goals"))

    def _rake(self, cells: DataFrame, add_marginal: _AddMarginal) -> DataFrame:
        """Run several raking iterations, rescaling the weights to each dimension's targets in turn."""
        for dim, name in list(enumerate(self.targets)) * _ITERATIONS_PER_CHECKPOINT:
            # A weight grows without bound when its target is infeasible. The cap only keeps it finite.
            new_weight = F.least(
                F.col("weight") * F.coalesce(_correction_factor(dim), F.lit(0.0)),
                F.lit(1e12),
            )
            cells = add_marginal(
                cells, name, F.col("tokens") * self._rate()
            ).withColumn("weight", new_weight)
        return cells

    def _report_misses(self, cells: DataFrame, add_marginal: _AddMarginal) -> None:
        sampled_tokens = F.col("tokens") * self._rate()
        for dim, name in enumerate(self.targets):
            cells = add_marginal(cells, name, sampled_tokens).withColumn(
                f"gap{dim}", sampled_tokens * F.abs(_correction_factor(dim) - 1)
            )
        deviations = [
            F.try_divide(F.sum(f"gap{dim}"), F.sum(sampled_tokens))
            for dim in range(len(self.targets))
        ]
        for name, deviation in zip(self.targets, cells.agg(*deviations).first()):
            if deviation and deviation > _DEVIATION_WARNING_THRESHOLD:
                _log.warning(
                    "The target for %s is out of reach, by %.1f%% of the sample",
                    name,
                    100 * deviation,
                )


# Sample half of the tokens, downweighting large sources, languages and topics and upweighting small ones.
BALANCED_MIXTURE = Mixture(
    {name: TemperedTarget(0.7) for name in ("source", "lang", "topic")}
)


def with_mixing_columns(
    documents: DataFrame, n_topics: int = 8, *, text_column: str = "text"
) -> DataFrame:
    """Add fallback ``n_tokens`` (word count) and ``topic`` columns, for a corpus without better ones.

    The topic is a bucket of the MinHash of the text's longer words, so texts with more vocabulary
    in common are more likely to share a topic. A null or empty text has zero tokens, and a text
    with no long words has a null topic. Existing columns with these names are replaced.
    """
    words_column = unique_column_name(documents, "words")
    hashes = F.transform(
        words_column,
        lambda word: F.when(
            F.octet_length(word) >= _TOPIC_WORD_BYTES, F.xxhash64(word)
        ),
    )
    text = F.coalesce(column(text_column), F.lit(""))
    tokenized = repartition_small_input(documents).withColumn(
        words_column, F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    )
    topic = F.pmod(F.array_min(hashes), F.lit(n_topics)).cast("int")
    return tokenized.withColumns(
        {"n_tokens": F.size(words_column).cast("bigint"), "topic": topic}
    ).drop(words_column)


def _add_marginal_by_window(cells: DataFrame, name: str, amount: Column) -> DataFrame:
    return cells.coalesce(1).withColumn(
        "marginal", F.sum(amount).over(Window.partitionBy(F.col("cell")[name]))
    )


def _add_marginal_by_join(cells: DataFrame, name: str, amount: Column) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    keyed = materialize_with_stats(
        cells.drop("marginal").withColumn("value", F.struct(F.col("cell")[name]))
    )
    marginals = keyed.groupBy("value").agg(F.sum(amount).alias("marginal"))
    return size_aware_join(keyed, marginals, ["value"]).drop("value")


def _correction_factor(dim: int) -> Column:
    """Return the ratio of a dimension's target to its current marginal, or null if the marginal is zero."""
    return F.try_divide(F.col("goals")[dim], "marginal")


def _target_weight(
    name: str, target: TemperedTarget | Mapping[object, float]
) -> Column:
    """Return the unnormalized target weight of the cell's value in a dimension."""
    if isinstance(target, TemperedTarget):
        return F.pow("marginal", F.lit(float(target.exponent)))
    value = F.col("cell")[name]
    map_args = [
        F.lit(item)
        for key, weight in target.items()
        if key is not None
        for item in (key, float(weight))
    ]
    explicit_weight = (
        F.try_element_at(F.create_map(*map_args), value) if map_args else F.lit(None)
    )
    return F.when(value.isNull(), float(target.get(None, 0))).otherwise(
        F.coalesce(explicit_weight, F.lit(0.0))
    )
