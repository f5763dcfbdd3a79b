"""Entry point for ``python -m txflow`` and for ``spark-submit``."""

from txflow.cli import main

if __name__ == "__main__":
    main()
