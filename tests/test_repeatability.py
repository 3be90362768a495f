"""Tests that randomly initialized jobs return the same rows regardless of input row order and file partitioning."""

from pathlib import Path

import numpy as np
import pytest

from cohortkit.plans import clustering, topics
from tests.support import DataFolder, assert_same_rows, read_arrow_table


@pytest.fixture(scope="module")
def reshuffled_dir(spark, sample_dir, tmp_path_factory) -> str:
    folder = DataFolder(spark, tmp_path_factory.mktemp("reshuffled"))
    for path in Path(sample_dir).glob("*.parquet"):
        table = read_arrow_table(sample_dir, path.stem)
        for row_indices in np.array_split(
            np.random.default_rng(0).permutation(table.num_rows), 3
        ):
            folder.add(path.stem, table.take(row_indices))
    return folder.path


@pytest.mark.parametrize(
    "job",
    [
        clustering.kmeans_assign,
        clustering.zip_and_cluster,
        topics.kmeans_text_topics,
    ],
)
def test_results_are_independent_of_storage_order(
    spark, sample_dir, reshuffled_dir, job
):
    assert_same_rows(job(spark, reshuffled_dir), job(spark, sample_dir))
