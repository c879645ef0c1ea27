"""Entry point for ``python -m scoremill`` and ``spark-submit``."""

from scoremill.cli import main

if __name__ == "__main__":
    main()
