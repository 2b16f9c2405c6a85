"""CLI entry point for ``python -m shopwake`` and ``spark-submit``."""

from shopwake.cli import main

if __name__ == "__main__":
    main()
