"""Entry point for ``python -m tocsin`` and ``spark-submit``."""

from tocsin.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
