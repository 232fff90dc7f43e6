"""Command-line interface for corpus jobs: ``python -m spendlab.llm JOB DATA_DIR [options]``."""

from collections.abc import Sequence

from spendlab import cli
from spendlab.jobs import find_jobs
from spendlab.llm import jobs

JOBS = find_jobs([jobs])


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job."""
    cli.main(argv, JOBS, "spendlab.llm", "Prepare text for training language models.")


if __name__ == "__main__":
    main()
