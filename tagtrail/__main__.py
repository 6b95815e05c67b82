"""CLI entry point for `python -m tagtrail` and `spark-submit`."""

from tagtrail.cli import main

if __name__ == "__main__":
    main()
