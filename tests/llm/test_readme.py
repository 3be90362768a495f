"""Tests that the README example runs and that the README and CLI list every job."""

import re
import runpy
from pathlib import Path

from cohortkit.cli import get_module_jobs
from cohortkit.llm import jobs
from cohortkit.sources.tables import read_table

README = Path(jobs.__file__).with_name("README.md").read_text(encoding="utf-8")


def test_readme_and_cli_list_every_job(monkeypatch, capsys):
    monkeypatch.setattr("sys.argv", ["cohortkit.llm", "list"])
    runpy.run_module("cohortkit.llm", run_name="__main__")
    listed_jobs = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed_jobs == list(get_module_jobs(jobs)) and all(
        f"`{name}`" in README for name in listed_jobs
    )


def test_readme_example_runs(spark, samples):
    docs, benchmark = (
        read_table(spark, str(samples / "sf0.001"), name)
        for name in ("documents", "benchmark")
    )
    namespace = {"docs": docs, "benchmark": benchmark}
    exec(re.search(r"```python\n(.*?)```", README, re.DOTALL)[1], namespace)
    assert (
        0 < namespace["clean"].count() < docs.count()
        and namespace["clean"].filter("text LIKE '%@%.com%'").isEmpty()
    )
