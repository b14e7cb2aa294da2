"""CLI entry point: run ``python -m panelrank`` or pass this file to ``spark-submit``."""

from panelrank.cli import main

if __name__ == "__main__":
    main()
