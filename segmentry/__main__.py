"""Entry point for ``python -m segmentry`` and ``spark-submit``."""

from segmentry.cli import main

if __name__ == "__main__":
    main()
