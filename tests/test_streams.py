"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

import os
import re
import shutil
import time

import pyarrow.parquet as pq
import pytest

from tests.support import create_arrow_table, recorded_plans, collect_sorted_rows
from wardlight.plans import streams
from wardlight.sources.tables import REQUESTS

STREAMING_JOBS = [
    streams.stream_reduced_requests,
    streams.stream_validity_counts,
    streams.stream_heat_seasonality,
    streams.stream_complaints_vs_building_age,
]


class StreamHarness:
    """Manages the input and output folders of a streaming job under test."""

    def __init__(self, folder):
        self.arrivals = folder / "arrivals"
        self.output = folder / "output"
        self.arrivals.mkdir()
        self.options = {"arrivals": str(self.arrivals), "output": str(self.output)}

    def deliver(self, arrow_table):
        path = self.arrivals / f"{len(list(self.arrivals.iterdir()))}.parquet"
        pq.write_table(arrow_table, path)
        return path

    def forget_commit(self, batch_id):
        """Delete a batch's commit log entry to simulate a crash between writing output and committing."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.output / "progress/commits" / name).unlink()


@pytest.fixture
def inbox(tmp_path):
    return StreamHarness(tmp_path)


@pytest.fixture
def requests(awkward_data):
    return pq.read_table(REQUESTS.path(awkward_data))


def test_reusing_totals_with_new_checkpoint_raises(
    spark, awkward_data, inbox, requests
):
    inbox.deliver(requests[:300])
    streams.stream_heat_seasonality(spark, awkward_data, **inbox.options)
    shutil.rmtree(inbox.output / "progress")
    inbox.deliver(requests[300:])
    with pytest.raises(Exception, match="progress"):
        streams.stream_heat_seasonality(spark, awkward_data, **inbox.options)


def test_earlier_cells_are_reclassified_when_dominant_type_changes(
    spark, awkward_data, inbox
):
    def process_batch(*zips):
        inbox.deliver(
            create_arrow_table(
                [{"incident_zip": text} for text in zips], REQUESTS.schema
            )
        )
        report_df = streams.stream_validity_counts(spark, awkward_data, **inbox.options)
        return collect_sorted_rows(
            report_df.where("column_name = 'incident_zip'").drop("column_name")
        )

    assert process_batch("10001", "90210", "BRONX") == [
        ("unknown", 0, 0, 1),
        ("zip", 1, 1, 0),
    ]
    assert process_batch("BRONX", "QUEENS") == [
        ("borough", 3, 0, 0),
        ("unknown", 0, 0, 2),
    ]


@pytest.fixture
def table(awkward_data, tmp_path):
    """Return an empty requests folder inside a data folder that contains all other tables."""
    shutil.copytree(
        awkward_data,
        tmp_path / "data",
        ignore=shutil.ignore_patterns("service_requests*"),
    )
    (tmp_path / "data/service_requests.parquet").mkdir()
    return tmp_path / "data/service_requests.parquet"


def test_file_modified_after_ingestion_raises(spark, requests, table, tmp_path):
    pq.write_table(requests[:5], table / "only.parquet")
    streams.stream_reduced_requests(spark, str(table.parent), output=f"{tmp_path}/out")
    pq.write_table(requests[:9], table / "only.parquet")
    with pytest.raises(RuntimeError, match="only.parquet has changed"):
        streams.stream_reduced_requests(
            spark, str(table.parent), output=f"{tmp_path}/out"
        )


def test_deduplicates_before_shuffle_and_prunes_stored_batches_by_key_range(
    spark, awkward_data, inbox
):
    def process_batch(*keys):
        inbox.deliver(
            create_arrow_table([{"unique_key": key} for key in keys], REQUESTS.schema)
        )
        with recorded_plans(spark) as plans:
            stored_df = streams.stream_reduced_requests(
                spark, awkward_data, **inbox.options
            )
        (write_plan,) = (text for text in plans if "InsertIntoHadoopFsRelation" in text)
        return write_plan, [key for key, *_ in collect_sorted_rows(stored_df)]

    process_batch(1, 2)
    process_batch(10, 12)
    plan, keys = process_batch(*[11, 12] * 1000)
    assert keys == [1, 2, 10, 11, 12]
    assert re.search(r"Exchange.*\n.*WindowGroupLimit", plan) and not re.search(
        "Python|Arrow|Pandas", plan
    )
    assert "1_10_12/rows" in plan and "0_1_2/rows" not in plan
