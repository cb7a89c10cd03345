"""Reshape nested census responses into labelled tables.

``parsed_responses`` is always the output of :func:`wardlight.sources.census_json.parse_responses`.
Repeated API calls are deduplicated by keeping the highest ``response_id``. This uses an aggregation,
so each task shuffles only its latest response per geography, however often it was fetched.
"""

from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.places import geoid_code
from wardlight.functions.text import quote, string_array_literal
from wardlight.sources.census_json import may_mention, parse_responses
from wardlight.sources.tables import AGE_BANDS, SEXES

MARGIN_SUFFIX = "_moe"

# The first and the last age band of each adult cohort.
COHORTS = {
    "millennials": ("18_19", "25_29"),
    "gen_x": ("30_34", "50_54"),
    "boomers": ("55_59", "85_up"),
}

# Number of response IDs initially searched for table outlines, and the range's growth factor per step.
_SEARCH_WIDTH = 32

_OUTLINE_ENTRY = "struct<column_key: string, indent: int, short_name: string>"


def count_estimates(data: Column) -> Column:
    """Count the non-null estimates in a response's ``data``."""
    tables = F.flatten(F.array_compact(F.transform(F.map_values(data), F.map_values)))
    counts = F.transform(
        tables,
        lambda table: F.array_size(F.array_compact(F.map_values(table.estimate))),
    )
    return F.aggregate(
        F.array_compact(counts), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )


def get_latest_estimates(parsed_responses: DataFrame) -> DataFrame:
    """Return the latest ``(geoid, zip_loc_code, table_id, estimate, error)`` per geography and table.

    ``estimate`` and ``error`` are maps indexed by column key.
    """
    return (
        parsed_responses.selectExpr("response_id", "explode(data) AS (geoid, by_table)")
        .selectExpr("response_id", "geoid", "explode(by_table) AS (table_id, figures)")
        .filter("figures IS NOT NULL")
        .groupBy("geoid", "table_id")
        .agg(F.max_by("figures", "response_id").alias("figures"))
        .select(
            "geoid",
            geoid_code(F.col("geoid")).alias("zip_loc_code"),
            "table_id",
            "figures.*",
        )
    )


def flatten(estimates: DataFrame, *, margins: bool = False) -> DataFrame:
    """Explode :func:`get_latest_estimates` to one row per value; margins of error get the key ``<key>_moe``."""
    stack_expr = (
        f"stack(2, '', estimate, '{MARGIN_SUFFIX}', error)"
        if margins
        else "stack(1, '', estimate)"
    )
    return (
        estimates.selectExpr("*", f"{stack_expr} AS (suffix, amounts)")
        .selectExpr("*", "explode(amounts) AS (key, amount)")
        .selectExpr(
            "geoid", "zip_loc_code", "table_id", "key || suffix AS column_key", "amount"
        )
    )


def build_column_labels(parsed_responses: DataFrame) -> DataFrame:
    """Build ``(table_id, column_key, indent, short_name, full_label)`` from each table's latest outline.

    The full label prefixes a column's name with its ancestors' names: ``Total Female 15 to 17 years``.
    """
    latest_columns = F.max_by("description.columns", "response_id").alias("columns")
    descriptions = (
        _extract_table_descriptions(parsed_responses)
        .groupBy("table_id")
        .agg(latest_columns)
    )
    outline = F.sort_array(F.transform(F.map_entries("columns"), _build_outline_entry))
    return (
        descriptions.withColumn("entry", outline)
        .withColumn("full_label", _build_full_labels(F.col("entry")))
        .select("table_id", F.inline(F.arrays_zip("entry", "full_label")))
        .select("table_id", "entry.*", "full_label")
    )


def find_table_labels(responses: DataFrame, table_ids: Iterable[str]) -> DataFrame:
    """Return :func:`build_column_labels` for the given tables, parsing only a few of the raw responses.

    Searches backwards from the highest ``response_id`` in growing ranges, which are pushed down to
    the scan. Stops when every table has an outline or no responses remain.
    """
    requested_tables = set(table_ids)
    latest_ids = {}
    response_id = F.col("response_id")
    (min_id, range_end), width = (
        responses.agg(F.min(response_id), F.max(response_id)).first(),
        _SEARCH_WIDTH,
    )
    while (
        (missing_tables := requested_tables - latest_ids.keys())
        and range_end is not None
        and range_end >= min_id
    ):
        in_range = response_id.between(max(min_id, range_end - width + 1), range_end)
        candidates = responses.filter(
            in_range & reduce(lambda acc, x: acc | x, map(may_mention, missing_tables))
        )
        descriptions = _extract_table_descriptions(parse_responses(candidates)).filter(
            F.col("table_id").isin(missing_tables)
        )
        latest_ids |= dict(
            descriptions.groupBy("table_id").agg(F.max(response_id)).collect()
        )
        range_end = range_end - width
        width = width * _SEARCH_WIDTH
    parsed_responses = parse_responses(
        responses.filter(response_id.isin(set(latest_ids.values())))
    )
    return build_column_labels(parsed_responses).filter(
        F.col("table_id").isin(requested_tables)
    )


def _extract_table_descriptions(parsed_responses: DataFrame) -> DataFrame:
    descriptions = parsed_responses.selectExpr(
        "response_id", "explode(tables) AS (table_id, description)"
    )
    return descriptions.filter("description IS NOT NULL")


def _build_outline_entry(column: Column) -> Column:
    return F.struct(
        column["key"].alias("column_key"),
        column["value"]["indent"].alias("indent"),
        F.btrim(column["value"]["name"], F.lit(":")).alias("short_name"),
    )


def _build_full_labels(outline: Column) -> Column:
    """Build an outline's full labels in one pass, tracking the path from the root to the current entry."""

    def visit_entry(acc: Column, entry: Column) -> Column:
        ancestors = F.filter(acc["path"], lambda node: node["indent"] < entry["indent"])
        path = F.concat(ancestors, F.array(entry))
        label = F.array_join(path["short_name"], " ")
        return F.struct(
            F.when(entry["indent"].isNull(), acc["path"]).otherwise(path).alias("path"),
            F.concat(acc["labels"], F.array(label)).alias("labels"),
        )

    acc_schema = f"struct<path: array<{_OUTLINE_ENTRY}>, labels: array<string>>"
    return F.aggregate(
        outline, F.struct(F.array(), F.array()).cast(acc_schema), visit_entry
    )["labels"]


def pivot_estimates(estimates: DataFrame, labels: DataFrame) -> DataFrame:
    """Pivot one census table's :func:`get_latest_estimates` to one column per estimate.

    Columns are ordered by key and named by label, with the key appended if names would collide. The
    labels are collected to the driver; they come from a single response, which bounds their size.
    """
    name_expr = F.replace(F.lower("full_label"), F.lit(" "), F.lit("_"))
    names_by_key = dict(sorted(labels.select("column_key", name_expr).collect()))
    name_counts = Counter([*names_by_key.values(), "geoid", "zip_loc_code", ""])
    aliases = [
        name if name_counts[name] == 1 else f"{name}_{key}"
        for key, name in names_by_key.items()
    ]
    ordered_estimates = F.transform(
        string_array_literal(names_by_key),
        lambda key: F.try_element_at("estimate", key),
    )
    estimate_exprs = (
        f"amounts[{index}] AS {quote(alias)}" for index, alias in enumerate(aliases)
    )
    with_amounts = estimates.withColumn("amounts", ordered_estimates)
    return with_amounts.selectExpr("geoid", "zip_loc_code", *estimate_exprs)


def aggregate_adult_cohorts(residents: DataFrame) -> DataFrame:
    """Compute the :data:`COHORTS` totals, their sum ``adults``, and ``millennial_share`` per ``zip_code``.

    A cohort's total is null if any of its age bands is null.
    """
    cohort_exprs = []
    for cohort, (first_band, last_band) in COHORTS.items():
        bands = AGE_BANDS[AGE_BANDS.index(first_band) : AGE_BANDS.index(last_band) + 1]
        cohort_exprs.append(
            " + ".join(f"{sex}_{band}" for sex in SEXES for band in bands)
            + f" AS {cohort}"
        )
    return (
        residents.selectExpr("zip_loc_code AS zip_code", *cohort_exprs)
        .withColumn("adults", F.expr(" + ".join(COHORTS)))
        .withColumn("millennial_share", F.try_divide("millennials", "adults"))
    )
