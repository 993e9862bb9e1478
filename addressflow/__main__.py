"""Entry point for ``python -m addressflow`` and ``spark-submit``."""

from addressflow.cli import main

if __name__ == "__main__":
    main()
