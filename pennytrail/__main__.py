"""Entry point for `python -m pennytrail` and spark-submit."""

from pennytrail.cli import main

if __name__ == "__main__":
    main()
