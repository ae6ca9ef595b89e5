"""Entry point for `python -m recordloom` and `spark-submit`."""

from recordloom.cli import main

if __name__ == "__main__":
    main()
