"""Entry point for ``python -m tocsin.llm`` and ``spark-submit``."""

from tocsin.llm.cli import main

if __name__ == "__main__":
    main()
