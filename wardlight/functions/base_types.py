"""Infer the base type of a cell from its text, independently of its column."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.numbers import is_float, is_integer
from wardlight.functions.text import lookup_name
from wardlight.functions.times import EXPORT_TIMESTAMP_FORMAT, is_valid_timestamp


class BaseType(IntEnum):
    """Base types, in order of precedence for type inference and tie-breaking."""

    INT = 0
    FLOAT = 1
    DATETIME = 2
    STRING = 3

    @property
    def label(self) -> str:
        """The type's name in profiles and reports."""
        return self.name.lower()

    def accepts(
        self, text: Column, time_format: str = EXPORT_TIMESTAMP_FORMAT
    ) -> Column:
        """Check whether the text parses as this type. FLOAT also accepts integers; STRING accepts anything."""
        match self:
            case BaseType.INT:
                return is_integer(text)
            case BaseType.FLOAT:
                return is_float(text)
            case BaseType.DATETIME:
                return is_valid_timestamp(text, time_format)
            case BaseType.STRING:
                return F.lit(True)


TYPE_LABELS = tuple(base_type.label for base_type in BaseType)


def detect_type(text: Column, time_format: str = EXPORT_TIMESTAMP_FORMAT) -> Column:
    """Return the ID of the first base type that accepts the text. Nulls are classified as strings."""
    case_expr = F.when(text.isNull(), BaseType.STRING.value)
    for base_type in (BaseType.INT, BaseType.FLOAT, BaseType.DATETIME):
        case_expr = case_expr.when(
            base_type.accepts(text, time_format), base_type.value
        )
    return case_expr.otherwise(BaseType.STRING.value)


def type_label(type_id: Column) -> Column:
    """Return the label for a base type ID."""
    return lookup_name(TYPE_LABELS, type_id)
