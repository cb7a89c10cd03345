"""Streaming jobs that incrementally update results as requests arrive.

Each job watches the ``arrivals`` directory for new Parquet files of requests or, if it is not set,
ingests the requests table and any files added to it. A job returns once all available data is
processed, or keeps running if ``interval`` is set. Restarting with the same ``output`` resumes from
the last checkpoint. Static tables are read once, at the start of each run.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight.functions.complaints import contains_uppercase_heat
from wardlight.operators.boroughs import REDUCED_COLUMNS, reduce_requests
from wardlight.operators.buildings import (
    ADDRESS_KEYS,
    count_buildings_by_address_and_year,
    clean_complaints,
    count_complaint_building_pairs,
    with_rates,
    count_buildings_by_year,
)
from wardlight.operators.city_rules import city_rules
from wardlight.operators.profiling import (
    VERDICT_COUNT_KEYS,
    apply_dominant_types,
    count_verdicts,
)
from wardlight.operators.reports import validity_summary
from wardlight.plans.buildings import clean_buildings
from wardlight.plans.lookups import load_gazetteer
from wardlight.plans.seasons import count_heat_by_month
from wardlight.sources.listings import load_state_zips
from wardlight.sources.scratch import freeze, resolve_output_folder
from wardlight.sources.tables import REQUEST_COLUMNS, REQUESTS
from wardlight.streaming.arrivals import (
    StreamSource,
    FolderStreamSource,
    TableStreamSource,
)
from wardlight.streaming.totals import RunningReport
from wardlight.streaming.unique_rows import DeduplicatingSink


def stream_reduced_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    arrivals: str | None = None,
    interval: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the reduced extract, resolving boroughs and deduplicating on ``unique_key``."""
    output_dir = resolve_output_folder(spark, output)
    places = _materialize_gazetteer(spark, data_dir)
    source = _open_request_stream(
        spark, data_dir, arrivals, output_dir, [*REDUCED_COLUMNS, "city"]
    )
    return DeduplicatingSink(
        source, output_dir, "unique_key", partial(reduce_requests, places=places)
    ).run(interval)


def stream_validity_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    arrivals: str | None = None,
    interval: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the validity report, handling changes in a column's dominant type.

    The running totals count each cell under its own type. Dominant types are applied at report time,
    so earlier cells move into or out of ``unknown`` without reprocessing. Cells are validated only
    at ingestion, so use a new ``output`` after changing rules or ZIP codes.
    """
    output_dir = resolve_output_folder(spark, output)
    rules = city_rules(freeze(load_state_zips(spark, data_dir)))
    return RunningReport(
        _open_request_stream(spark, data_dir, arrivals, output_dir, REQUEST_COLUMNS),
        output_dir,
        keys=VERDICT_COUNT_KEYS,
        count=lambda batch: count_verdicts(batch, rules),
        report=lambda totals: validity_summary(
            apply_dominant_types(totals, REQUEST_COLUMNS, rules)
        ),
    ).run(interval)


def stream_heat_seasonality(
    spark: SparkSession,
    data_dir: str,
    *,
    arrivals: str | None = None,
    interval: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update heat complaint counts per borough and month."""
    output_dir = resolve_output_folder(spark, output)
    places = _materialize_gazetteer(spark, data_dir)
    columns = ["complaint_type", "created_date", "city", "borough"]
    return RunningReport(
        _open_request_stream(spark, data_dir, arrivals, output_dir, columns),
        output_dir,
        keys=["borough", "month_no", "month_name"],
        count=lambda batch: count_heat_by_month(batch, places),
    ).run(interval)


def stream_complaints_vs_building_age(
    spark: SparkSession,
    data_dir: str,
    *,
    arrivals: str | None = None,
    interval: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Join incoming heat complaints to buildings and update the complaint rate per year built."""
    output_dir = resolve_output_folder(spark, output)
    columns = ["unique_key", "complaint_type", "incident_address", "city", "borough"]
    source = _open_request_stream(spark, data_dir, arrivals, output_dir, columns)
    buildings = clean_buildings(spark, data_dir)
    places = _materialize_gazetteer(spark, data_dir)
    building_totals = freeze(count_buildings_by_year(buildings))
    # Cache the building counts partitioned and sorted by the join keys to avoid reshuffling them per micro-batch.
    building_counts = (
        count_buildings_by_address_and_year(buildings)
        .repartition(*ADDRESS_KEYS)
        .sortWithinPartitions(*ADDRESS_KEYS)
        .persist()
    )

    def count_batch(batch: DataFrame) -> DataFrame:
        return count_complaint_building_pairs(
            clean_complaints(batch, places, contains_uppercase_heat()), building_counts
        )

    try:
        build_report = partial(with_rates, totals=building_totals)
        return RunningReport(
            source, output_dir, ["year_built"], count_batch, build_report
        ).run(interval)
    finally:
        building_counts.unpersist()


def _materialize_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return freeze(load_gazetteer(spark, data_dir))


def _open_request_stream(
    spark: SparkSession,
    data_dir: str,
    arrivals: str | None,
    output_dir: str,
    columns: Sequence[str],
) -> StreamSource:
    """Create a request stream with only ``columns``, since Spark cannot prune a micro-batch's columns later."""
    if arrivals:
        full_schema = StructType.fromDDL(REQUESTS.schema)
        return FolderStreamSource(
            spark, arrivals, StructType([full_schema[name] for name in columns])
        )
    schema = REQUESTS.read(spark, data_dir).select(*columns).schema
    return TableStreamSource(
        spark, REQUESTS.path(data_dir), schema, f"{output_dir}/ledger"
    )
