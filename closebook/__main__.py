"""Entry point of the report CLI, for ``python -m closebook`` and ``spark-submit``."""

from closebook.cli import main

if __name__ == "__main__":
    main()
