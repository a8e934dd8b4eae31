"""Entry point for ``python -m scripdesk`` and for spark-submit."""

from scripdesk.cli import main

if __name__ == "__main__":
    main()
