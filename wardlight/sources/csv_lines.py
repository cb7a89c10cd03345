"""Parse a CSV export stored as a ``(line_no, line_text)`` table with one record per line.

Spark's CSV parser silently repairs invalid quoting. This module first validates each line against the
CSV grammar, so malformed records are rejected instead of being loaded with misaligned values.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.evaluation import evaluate_once
from wardlight.functions.text import quote, safe_name, strip

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'


class CsvLines:
    """Splits a CSV export with the given columns into its header, valid records and malformed lines."""

    def __init__(self, lines_df: DataFrame, columns: Sequence[str]):
        self._lines = lines_df
        self._columns = columns

    @classmethod
    def of_files(
        cls, spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
    ) -> "CsvLines":
        """Read lines from files, without a ``line_no`` column. All files must start with the same header."""
        lines_df = spark.read.text(list(paths)).toDF("line_text")
        first_blocks_df = lines_df.filter(
            "_metadata.file_block_start = 0 AND line_text != ''"
        ).select(
            "_metadata.file_path",
            "line_text",
            F.monotonically_increasing_id().alias("place"),
        )
        headers_df = first_blocks_df.groupBy("file_path").agg(
            F.min_by("line_text", "place").alias("header")
        )
        headers = headers_df.dropDuplicates(["header"]).take(2)
        if len(headers) > 1:
            raise ValueError(
                f"{headers[1].file_path}: the header does not conform to {headers[0].file_path}"
            )
        csv_lines = cls(lines_df, columns)
        csv_lines.header = headers[0].header if headers else None
        return csv_lines

    @cached_property
    def header(self) -> str | None:
        """The first line, or None if there are no lines."""
        header_rows = self._header_line().collect()
        return header_rows[0].line_text if header_rows else None

    def header_fields(self) -> DataFrame:
        """Return ``(ordinal, column_name, safe_name)`` for each header field."""
        fields_df = self._header_line().select(F.posexplode(F.split("line_text", ",")))
        name = strip(F.col("col"))
        return fields_df.select(
            (F.col("pos") + 1).alias("ordinal"),
            name.alias("column_name"),
            safe_name(name).alias("safe_name"),
        )

    def records(self, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` followed by the parsed fields of each well-formed line, null where empty."""
        return self.split(
            self._body().filter(self._is_well_formed()), *passthrough_cols
        )

    def checked(self) -> DataFrame:
        """Return all data lines with a ``well_formed`` flag."""
        return self._body().withColumn("well_formed", self._is_well_formed())

    def split(self, valid_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Parse already validated lines into the same format as :meth:`records`."""
        terminated_line = F.concat("line_text", F.lit(","))
        fields = F.transform(
            F.regexp_extract_all(terminated_line, F.lit(rf"\G({_FIELD_PATTERN}),")),
            _unquote,
        )
        field_exprs = (
            f"get(fields, {i}) AS {quote(name)}" for i, name in enumerate(self._columns)
        )
        return valid_df.withColumn("fields", evaluate_once(fields)).selectExpr(
            *passthrough_cols, *field_exprs
        )

    def malformed(self) -> DataFrame:
        """Return the raw lines with a wrong field count or invalid quoting."""
        return self._body().filter(~self._is_well_formed())

    def _header_line(self) -> DataFrame:
        return self._lines.filter(
            F.col("line_no") == self._lines.agg(F.min("line_no")).scalar()
        )

    def _body(self) -> DataFrame:
        """Filter out empty lines and the header, which repeats where files were concatenated."""
        return self._lines.filter(~F.col("line_text").isin("", self.header or ""))

    def _is_well_formed(self) -> Column:
        comma_count = max(len(self._columns) - 1, 0)
        return F.col("line_text").rlike(
            rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{comma_count}}}+\z"
        )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
