"""CLI entry point. Run with ``python -m daymark`` or pass this file to ``spark-submit``."""

from daymark.cli import main

if __name__ == "__main__":
    main()
