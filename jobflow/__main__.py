"""Entry point for ``python -m jobflow`` and ``spark-submit``."""

from jobflow.cli import main

if __name__ == "__main__":
    main()
