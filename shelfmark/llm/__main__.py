"""``python -m shelfmark.llm JOB FOLDER`` runs one of the corpus reports."""

from shelfmark.catalog import discover_jobs
from shelfmark.cli import main
from shelfmark.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries), program="shelfmark.llm")
