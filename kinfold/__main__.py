"""Entry point for ``python -m kinfold`` and ``spark-submit``."""

from kinfold.cli import main

if __name__ == "__main__":
    main()
