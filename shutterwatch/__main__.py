"""Entry point for ``python -m shutterwatch`` and ``spark-submit``."""

from shutterwatch.cli import main

if __name__ == "__main__":
    main()
