"""CLI entry point for ``python -m ledgerlens`` and ``spark-submit``."""

from ledgerlens.cli import main

if __name__ == "__main__":
    main()
