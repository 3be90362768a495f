"""Tests for limiting peak disk usage during matching."""

import os
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cohortkit import runtime
from tests.support import DataFolder

N_STARTUPS = 2_400
N_RESEARCHERS = 3_600
WORDS_PER_TEXT = 60

# Uncompressed size of all vectors: an 8-byte index and an 8-byte weight per word.
BYTES_PER_COPY = 16 * WORDS_PER_TEXT * (N_STARTUPS + N_RESEARCHERS)


@pytest.fixture(scope="module")
def texts_dir(spark, tmp_path_factory) -> str:
    # Synthetic vocabulary and descriptions.
    words = [
        "".join(letters) for letters in product("qxz", "abcdefghijklm", "nopqrstuvwxyz")
    ]
    folder = DataFolder(spark, tmp_path_factory.mktemp("texts"))
    rng = np.random.default_rng(0)
    for name, n in (("startup", N_STARTUPS), ("researcher", N_RESEARCHERS)):
        texts = [
            " ".join(rng.choice(words, WORDS_PER_TEXT, replace=False)) for _ in range(n)
        ]
        folder.add(
            f"{name}s", pa.table({f"{name}_id": np.arange(n), "description": texts})
        )
    return folder.path


def file_sizes(dirs: list[str]) -> dict[str, int]:
    sizes = {}
    for path in (
        os.path.join(parent, name)
        for root in dirs
        for parent, _, names in os.walk(root)
        for name in names
    ):
        with suppress(FileNotFoundError):
            sizes[path] = os.path.getsize(path)
    return sizes


def measure_peak_disk_usage(spark, build_df) -> tuple[int, list]:
    """Build and collect a DataFrame; return the peak bytes in new shuffle files and scratch tables, and the rows."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    dirs = [spark.conf.get("spark.checkpoint.dir"), *local_dirs]
    baseline, peak_bytes = file_sizes(dirs), 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: build_df().collect())
        while wait([future], timeout=0.1).not_done:
            peak_bytes = max(
                peak_bytes,
                sum(
                    size
                    for path, size in file_sizes(dirs).items()
                    if path not in baseline
                ),
            )
    return peak_bytes, future.result()


@pytest.mark.parametrize("own, meanwhile", [(None, "true"), ("false", "false")])
def test_shuffle_cleanup_restores_session_config(spark, own, meanwhile):
    session = spark.newSession()
    if own:
        session.conf.set(runtime.SHUFFLE_CLEANUP_SETTING, own)
    with pytest.raises(InterruptedError), runtime.short_lived_shuffles(session):
        with runtime.short_lived_shuffles(session):
            pass
        assert session.conf.get(runtime.SHUFFLE_CLEANUP_SETTING) == meanwhile
        raise InterruptedError
    assert session.conf.get(runtime.SHUFFLE_CLEANUP_SETTING, None) == own
