"""Entry point for ``python -m ratingyard.llm`` and for spark-submit."""

from ratingyard.llm.commands import main

if __name__ == "__main__":
    main()
