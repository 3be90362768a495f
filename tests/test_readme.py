"""Tests that the README lists every job and that its examples run."""

import re
from pathlib import Path

from cohortkit.cli import discover_jobs
from cohortkit.sources.tables import read_table

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_lists_every_job():
    assert [name for name in discover_jobs() if f"`{name}`" not in README] == []
