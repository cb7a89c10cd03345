"""Helpers for adding an operator's output columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wardlight.functions.text import quote
from wardlight.llm.arrays import batch_slices


def column(name: str) -> Column:
    """Reference a column by its exact name, treating dots literally."""
    return F.col(quote(name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing any existing columns with the same names."""
    temp_column = unique_column_name(df, "fields")
    fields = {name: F.col(temp_column)[name] for name in field_names}
    return df.withColumn(temp_column, struct).withColumns(fields).drop(temp_column)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_chunk_bytes: int = 1 << 20,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that takes an Arrow string array.

    Each Spark batch is processed in chunks to bound memory usage. Individual strings are never split.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        results = [
            func(texts[row_slice]).cast(arrow_type)
            for row_slice in batch_slices(sizes, max_chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply_in_chunks, spark_type)
