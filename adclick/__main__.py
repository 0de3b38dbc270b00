"""CLI entry point for `python -m adclick` and `spark-submit`."""

from adclick.cli import main

main()
