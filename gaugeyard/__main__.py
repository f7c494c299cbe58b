"""CLI entry point for ``python -m gaugeyard`` and spark-submit."""

from gaugeyard.cli import main

main()
