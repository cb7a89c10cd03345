"""Rules for semantic type detection and value validation.

A rule consists of functions over column expressions, so custom rules compile to native Spark
expressions just as the built-in ones do::

    plate = Rule(
        "licence_plate",
        matches=[lambda cell: cell.text.rlike("^[A-Z]{3}-[0-9]+$")],
        valid_if=[lambda cell: F.length(cell.text) == 8],
    )
    label_columns(df, ["plate"], RuleSet([plate]))
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.city import MISSING_TOKENS
from wardlight.functions.base_types import BaseType
from wardlight.functions.evaluation import evaluate_once
from wardlight.functions.text import lookup_name, quote
from wardlight.functions.times import EXPORT_TIMESTAMP_FORMAT
from wardlight.operators.columns import column_name, unpivot_to_cells
from wardlight.operators.partitioning import lookup_join

VALID = "valid"
INVALID = "invalid"
NOT_EVALUATED = "n/a"
UNDETERMINABLE = "undeterminable"

# Verdict codes come in pairs, where the odd code means failure. This is the first pair; each rule
# adds a (valid, invalid) pair.
_MISSING, _UNMATCHED = 0, 1


@dataclass(frozen=True)
class Cell:
    """The input to a rule's checks: the raw text, its parsed value, and whether that is in the domain."""

    text: Column
    value: Column
    listed: Column | None


Check = Callable[[Cell], Column]


@dataclass(frozen=True)
class Rule:
    """A semantic type and its checks. A check that returns null fails; an empty list of checks passes.

    :param name: the semantic type assigned to matching values
    :param matches: checks that must all pass for a value to be of this type
    :param valid_if: checks that must all pass for a matching value to be valid
    :param base_type: restricts the rule to this base type, if set
    :param read: parses text of that base type into ``cell.value``, once for all checks
    :param domain: a single-column lookup table of any size; ``cell.listed`` is true if it contains ``cell.value``
    :param small_domain: whether the domain is known to be small, so it is broadcast without a size check
    :param judges: whether the rule evaluates validity; if not, its matches are ``n/a``
    """

    name: str
    matches: Sequence[Check] = ()
    valid_if: Sequence[Check] = ()
    base_type: BaseType | None = None
    read: Callable[[Column], Column] | None = None
    domain: DataFrame | None = None
    small_domain: bool = False
    judges: bool = True

    def prepare(
        self,
        df: DataFrame,
        text: Column,
        applies: Column,
        parsed_column: str,
        in_domain_column: str,
    ) -> tuple[DataFrame, Cell]:
        """Add the named helper columns that the checks need, and return the DataFrame with its :class:`Cell`."""
        if self.read is None and self.domain is None:
            return df, Cell(text, text, None)
        df = df.withColumn(
            parsed_column, F.when(applies, self.read(text) if self.read else text)
        )
        if self.domain is None:
            return df, Cell(text, F.col(parsed_column), None)
        domain = (
            self.domain.toDF(parsed_column)
            .distinct()
            .withColumn(in_domain_column, F.lit(True))
        )
        if self.small_domain:
            df = df.join(F.broadcast(domain), parsed_column, "left")
        else:
            df = lookup_join(df, domain, [parsed_column])
        return df, Cell(text, F.col(parsed_column), F.col(in_domain_column).isNotNull())


@dataclass(frozen=True)
class RuleSet:
    """Rules in order of precedence: each value is labelled by the first matching rule.

    :param missing: missing-value tokens that, like null, match no rule
    :param unmatched: the semantic type and validity of a value that no rule matches
    :param time_format: the pattern used to detect ``datetime`` values
    """

    rules: Sequence[Rule]
    missing: Sequence[str] = MISSING_TOKENS
    unmatched: tuple[str | None, str | None] = (UNDETERMINABLE, NOT_EVALUATED)
    time_format: str = EXPORT_TIMESTAMP_FORMAT

    def judge(
        self, df: DataFrame, text: Column, type_no: Column | None = None
    ) -> DataFrame:
        """Evaluate the rules and add ``verdict``, an integer code that :meth:`labels` decodes.

        If the text's base type is passed as ``type_no``, a typed rule applies only to that exact type.
        Otherwise it applies to any text that can be parsed as its type.
        """
        verdict = F.when(text.isNull() | text.isin(*self.missing), _MISSING)
        helper_columns = []
        for index, rule in enumerate(self.rules, start=1):
            helper_columns += [f"_reading_{index}", f"_listed_{index}"]
            applies = self._applies(rule, text, type_no)
            df, cell = rule.prepare(df, text, applies, *helper_columns[-2:])
            is_valid = _all_checks_pass(rule.valid_if, cell, F.lit(True))
            verdict = verdict.when(
                _all_checks_pass(rule.matches, cell, applies),
                F.when(is_valid, 2 * index).otherwise(2 * index + 1),
            )
        return df.withColumn("verdict", verdict.otherwise(_UNMATCHED)).drop(
            *helper_columns
        )

    def labels(self) -> tuple[Column, Column]:
        """Decode ``verdict`` into the ``semantic_type`` and ``is_valid`` columns."""
        outcomes = [
            (rule.name, validity if rule.judges else NOT_EVALUATED)
            for rule in self.rules
            for validity in (VALID, INVALID)
        ]
        semantic_types, validities = zip(
            self.unmatched, self.unmatched, *outcomes, strict=True
        )
        verdict = F.col("verdict")
        return (
            lookup_name(semantic_types, verdict).alias("semantic_type"),
            lookup_name(validities, verdict).alias("is_valid"),
        )

    def _applies(self, rule: Rule, text: Column, type_no: Column | None) -> Column:
        if rule.base_type is None:
            return F.lit(True)
        if type_no is None:
            return rule.base_type.accepts(text, self.time_format)
        return type_no == rule.base_type.value


def _all_checks_pass(
    checks: Sequence[Check], cell: Cell, precondition: Column
) -> Column:
    return reduce(operator.and_, (check(cell) for check in checks), precondition)


def label_columns(
    df: DataFrame, columns: Sequence[str], rules: RuleSet, keep: Sequence[str] = ()
) -> DataFrame:
    """``(*keep, column_name, value, semantic_type, is_valid)`` for every cell of the columns."""
    evaluated_cells = rules.judge(unpivot_to_cells(df, columns, keep), F.col("value"))
    return evaluated_cells.select(*keep, column_name(columns), "value", *rules.labels())


def with_validation_failures(
    df: DataFrame, rules_by_column: Mapping[str, RuleSet]
) -> DataFrame:
    """Validate each given column against its own rules. A cell fails unless it is missing or valid.

    Adds ``failed_columns``, the comma-separated names of a row's failing columns, and ``failures``, their count.
    """
    flag_columns = [f"_failure_{index}" for index in range(len(rules_by_column))]
    for flag_column, (name, rules) in zip(
        flag_columns, rules_by_column.items(), strict=True
    ):
        df = rules.judge(df, F.col(quote(name))).withColumn(
            flag_column, F.expr("verdict & 1")
        )
    failed_names = (
        F.when(F.col(flag_column) == 1, name)
        for flag_column, name in zip(flag_columns, rules_by_column, strict=True)
    )
    return (
        df.withColumn("failed_columns", F.concat_ws(",", *failed_names))
        .withColumn("failures", evaluate_once(F.expr(" + ".join(flag_columns))))
        .drop("verdict", *flag_columns)
    )
