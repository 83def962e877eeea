"""Entry point for ``python -m millwright`` and for ``spark-submit``."""

from millwright.cli import main

if __name__ == "__main__":
    main()
