"""Entry point for ``python -m salesmill`` and for ``spark-submit``."""

from salesmill.cli import main

if __name__ == "__main__":
    main()
