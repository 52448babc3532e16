"""Command-line entry point for the corpus jobs: `python -m pennytrail.llm`."""

from pennytrail.cli import main
from pennytrail.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
