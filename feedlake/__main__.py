"""The entry point for ``python -m feedlake`` and for ``spark-submit``."""

from feedlake.cli import main

if __name__ == "__main__":
    main()
