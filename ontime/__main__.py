"""Entry point for ``python -m ontime`` and ``spark-submit``."""

from ontime.cli import main

if __name__ == "__main__":
    main()
