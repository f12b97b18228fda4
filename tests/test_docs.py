import re
from pathlib import Path

from shelfmark.catalog import JOBS

JOB_PAGE = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
DOCUMENTED_COLUMNS = dict(
    re.findall(r"### (\w+)\n.*?- Returns: (\w+(?:,\s+\w+)*)", JOB_PAGE, re.DOTALL)
)


def test_every_job_is_documented():
    assert DOCUMENTED_COLUMNS.keys() == JOBS.keys()
