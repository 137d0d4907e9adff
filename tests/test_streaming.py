"""Test that streaming jobs produce the expected results regardless of arrival order or restarts."""

import os
import random
from pathlib import Path

import pytest

from deedmark.streaming.estimates import stream_error_monitor, stream_request_outcomes
from deedmark.streaming.guides import (
    stream_funnel_by_month,
    stream_price_bands,
    stream_processed_sales,
)
from tests.comparison import assert_matches_reference
from tests.tables import make_guide, read_rows, write_rows

STREAMS = [
    (stream_processed_sales, "guides"),
    (stream_funnel_by_month, "guides"),
    (stream_price_bands, "guides"),
    (stream_request_outcomes, "estimate_requests"),
    (stream_error_monitor, "holdout_scores"),
]


def undo_commit(output_dir: str, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a failure between writing and committing it."""
    (commits_dir,) = Path(output_dir).glob("checkpoints/*/commits")
    for filename in (str(batch_id), f".{batch_id}.crc"):
        (commits_dir / filename).unlink()


@pytest.mark.parametrize(("job", "table"), STREAMS)
def test_restarts_and_replayed_batches_do_not_drop_or_duplicate_rows(
    spark, odd_tables, tmp_path, out, job, table
):
    rows = read_rows(f"{odd_tables}/{table}.parquet")
    random.Random(2).shuffle(rows)
    data_dir = str(tmp_path)
    source_dir = tmp_path / f"{table}.parquet"
    source_dir.mkdir()
    assert job(spark, data_dir, out).collect() == []

    for batch_id in range(2):
        write_rows(source_dir / f"{batch_id}.parquet", table, rows[batch_id::3])
        assert_matches_reference(job(spark, data_dir, out), job, data_dir)

    undo_commit(out, batch_id=1)
    write_rows(source_dir / "2.parquet", table, rows[2::3])
    assert_matches_reference(job(spark, data_dir, out), job, odd_tables)


def test_late_payment_in_backdated_file_rewrites_only_affected_partition(
    spark, tmp_path, out
):
    source_dir = tmp_path / "guides.parquet"
    write_rows(
        source_dir / "march.parquet",
        "guides",
        [make_guide(1), make_guide(2, declared_value=200_000.0)],
    )
    stream_price_bands(spark, str(tmp_path), out)
    unaffected_partition = Path(out, "price_bands", "deal_month=3", "price_band=1")
    original_files = sorted(unaffected_partition.iterdir())

    write_rows(
        source_dir / "december.parquet", "guides", [make_guide(3, source_month=12)]
    )
    os.utime(source_dir / "december.parquet", (1_000_000_000, 1_000_000_000))
    assert sorted(stream_price_bands(spark, str(tmp_path), out).collect()) == [
        (3, 1, 1, 0),
        (3, 3, 2, 1),
    ]
    assert sorted(unaffected_partition.iterdir()) == original_files
