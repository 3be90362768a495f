"""Streaming tests for incremental input, out-of-order data and failure recovery."""

from pathlib import Path

import numpy as np
import pytest

from cohortkit.plans import ingest
from cohortkit.sources.layouts import COMPANIES
from cohortkit.sources.workspace import Workspace
from cohortkit.streaming import deliveries
from tests.support import rows


def delete_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    (commits_dir,) = Path(output_dir).glob("checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_streaming_ingest_matches_batch_read(spark, awkward_dir, output_dir):
    summary_rows = deliveries.stream_csv_ingest(
        spark, awkward_dir, output_dir
    ).collect()
    workspace = Workspace.open(spark, output_dir)
    assert rows(deliveries.read_ingested_records(workspace, COMPANIES)) == rows(
        ingest.csv_scan_strings(spark, awkward_dir)
    )
    quarantined_rows = deliveries.read_quarantined_lines(workspace).collect()
    assert len(quarantined_rows) == sum(row.n_rejected for row in summary_rows)
    assert {row.reason for row in quarantined_rows} == {
        "empty",
        "bad_quotes",
        "wrong_width",
        "unknown_dataset",
    }
