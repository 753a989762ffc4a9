"""CLI entry point. Run ``python -m placewise`` or pass this file to ``spark-submit``."""

from placewise.cli import main

main()
