"""Command-line entry point: ``python -m revlens [load] [groups] [harbingers] -i IN -o OUT``."""

from revlens.plans.batch import main

if __name__ == "__main__":
    main()
