"""CLI entry point for ``python -m offcentre`` and ``spark-submit``."""

from offcentre.cli import main

if __name__ == "__main__":
    main()
