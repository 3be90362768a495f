"""``python -m cohortkit.llm``: list or run the corpus jobs."""

from cohortkit import cli
from cohortkit.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.get_module_jobs(jobs))
