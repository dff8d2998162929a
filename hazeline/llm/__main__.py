"""Command-line entry point for the corpus jobs: ``python -m hazeline.llm JOB DATA_DIR OUT_DIR``."""

from __future__ import annotations

from collections.abc import Sequence

from hazeline import cli
from hazeline.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, cli.get_module_jobs(jobs), "hazeline.llm")


if __name__ == "__main__":
    main()
