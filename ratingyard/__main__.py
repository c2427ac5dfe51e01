"""Entry point for ``python -m ratingyard`` and for spark-submit."""

from ratingyard.cli.main import main

if __name__ == "__main__":
    main()
