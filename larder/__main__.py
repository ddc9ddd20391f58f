"""CLI entry point: run ``python -m larder --help``, or pass this file to ``spark-submit``."""

from larder.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
