"""CLI entry point, which can also be passed to spark-submit."""

from spendlab.cli import main

main()
