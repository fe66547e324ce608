"""CLI entry point for listing and running corpus jobs via ``python -m voltscout.llm`` or ``spark-submit``."""

from __future__ import annotations

from collections.abc import Sequence

from voltscout import cli
from voltscout.llm import jobs
from voltscout.plans import catalog


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus jobs CLI."""
    parser, _ = cli.build_job_parser(
        "voltscout.llm",
        "List the corpus jobs or run one.",
        catalog.discover_jobs([jobs]),
    )
    cli.execute(parser, argv)


if __name__ == "__main__":
    main()
