"""Entry point for `python -m talentlake.llm`."""

from talentlake.llm.cli import main

if __name__ == "__main__":
    main()
