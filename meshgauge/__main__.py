"""CLI entry point for ``python -m meshgauge`` and ``spark-submit``."""

from meshgauge.cli import main

if __name__ == "__main__":
    main()
