"""Makes the package runnable with `python -m talentlake` and with spark-submit."""

from talentlake.cli import main

if __name__ == "__main__":
    main()
