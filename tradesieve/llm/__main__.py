"""Entry point for ``python -m tradesieve.llm`` and ``spark-submit``."""

from tradesieve.llm.cli import main

if __name__ == "__main__":
    main()
