"""Entry point for ``python -m spindlewatch`` and ``spark-submit``."""

from spindlewatch.cli import main

if __name__ == "__main__":
    main()
