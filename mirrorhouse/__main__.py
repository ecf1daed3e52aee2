"""Entry point for ``python -m mirrorhouse`` and ``spark-submit``."""

from mirrorhouse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
