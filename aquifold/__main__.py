"""Entry point: run with `python -m aquifold`, or pass this file to spark-submit."""

from aquifold.cli import main

if __name__ == "__main__":
    main()
