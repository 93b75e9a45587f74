"""Entry point for ``python -m vialflow`` and for ``spark-submit``."""

from vialflow.cli import main

if __name__ == "__main__":
    main()
