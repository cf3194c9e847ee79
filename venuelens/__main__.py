"""Entry point for ``python -m venuelens`` and ``spark-submit``."""

from venuelens.cli import main

if __name__ == "__main__":
    main()
