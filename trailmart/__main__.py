"""Entry point for ``python -m trailmart`` and for ``spark-submit``."""

from trailmart.jobs.cli import main

if __name__ == "__main__":
    main()
