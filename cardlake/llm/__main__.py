"""CLI entry point for the corpus jobs: ``python -m cardlake.llm``."""

from cardlake.cli import main

if __name__ == "__main__":
    main(areas=["llm"])
