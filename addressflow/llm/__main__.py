"""Entry point for ``python -m addressflow.llm`` and ``spark-submit``."""

from addressflow.llm.cli import main

if __name__ == "__main__":
    main()
