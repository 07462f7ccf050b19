"""Entry point for ``python -m firstdose`` and for spark-submit."""

from firstdose.cli import main

if __name__ == "__main__":
    main()
