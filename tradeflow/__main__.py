"""Entry point for ``python -m tradeflow`` and for ``spark-submit``."""

from tradeflow.cli import main

if __name__ == "__main__":
    main()
