"""CLI entry point for the corpus reports."""

from daymark.catalog import discover_module_jobs
from daymark.cli import main
from daymark.llm import reports

if __name__ == "__main__":
    main(jobs=discover_module_jobs(reports))
