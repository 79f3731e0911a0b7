"""Entry point for ``python -m fieldgauge`` and ``spark-submit``."""

from fieldgauge.cli import main

if __name__ == "__main__":
    main()
