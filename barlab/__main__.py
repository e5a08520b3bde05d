"""CLI entry point for ``python -m barlab`` and ``spark-submit``."""

from barlab.cli import main

if __name__ == "__main__":
    main()
