"""Entry point for ``python -m formlake`` and ``spark-submit``."""

from formlake.cli import main

if __name__ == "__main__":
    main()
