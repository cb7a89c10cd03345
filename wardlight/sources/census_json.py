"""Parse saved census API responses using an explicit nested schema."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.evaluation import evaluate_once

_ESTIMATES_SCHEMA = "struct<estimate: map<string, double>, error: map<string, double>>"
_SUCCESS_FIELDS = f"""
    tables: map<string, struct<columns: map<string, struct<name: string, indent: int>>>>,
    data: map<string, map<string, {_ESTIMATES_SCHEMA}>>
"""
_ERROR_FIELDS = "error: string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# A random field name that cannot collide with a key in any saved response body.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse ``body_text`` and add its ``tables`` and ``data`` fields as columns.

    Both are null unless the body is a single complete response matching the schema. Malformed
    bodies yield no partial results and never fail the job.
    """
    parsed = _with_parsed_json(responses, "answer", F.col("body_text"), _SUCCESS_FIELDS)
    fields = {name: F.col(f"answer.{name}") for name in ("tables", "data")}
    has_required_fields = fields["tables"].isNotNull() & fields["data"].isNotNull()
    validated_fields = {
        name: F.when(has_required_fields, field) for name, field in fields.items()
    }
    return parsed.withColumns(validated_fields).drop("answer")


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Add an ``outcome`` column that classifies each parsed response.

    The value is ``ok`` for a valid response, ``refused`` for any other well-formed object with an
    ``error`` field, and ``unreadable`` otherwise.
    """
    is_ok = F.col("data").isNotNull()
    with_errors = _with_parsed_json(
        parsed, "refusal", F.when(~is_ok, F.col("body_text")), _ERROR_FIELDS
    )
    outcome = F.when(is_ok, "ok").when(F.col("refusal.error").isNotNull(), "refused")
    return with_errors.withColumn("outcome", outcome.otherwise("unreadable")).drop(
        "refusal"
    )


def may_mention(name: str) -> Column:
    """Return a cheap prefilter with no false negatives, to skip parsing bodies that cannot contain this key."""
    body = F.col("body_text")
    return body.contains(name) | body.contains("\\")


def _with_parsed_json(
    df: DataFrame, name: str, json_text: Column, fields_ddl: str
) -> DataFrame:
    """Parse JSON into a struct column, which is null unless the text is exactly one object matching the schema.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed as the
    first element of an array and accepted only if the second element is the appended sentinel.
    """
    wrapped_json = F.concat(
        F.lit('{"items": ['), json_text, F.lit(f', {{"{_END_SENTINEL}": true}}]}}')
    )
    schema = (
        f"items array<struct<{fields_ddl}, {_END_SENTINEL}: boolean>>, damaged string"
    )
    items = F.col("wrapper.items")
    is_valid = F.col("wrapper.damaged").isNull() & F.get(items, 1)[_END_SENTINEL]
    return (
        df.withColumn(
            "wrapper",
            evaluate_once(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
        )
        .withColumn(name, F.when(is_valid, F.get(items, 0)))
        .drop("wrapper")
    )
