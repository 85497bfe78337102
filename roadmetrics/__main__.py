"""Entry point of ``python -m roadmetrics``."""

from roadmetrics.cli import main

if __name__ == "__main__":
    main()
