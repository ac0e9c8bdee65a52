"""Entry point for ``python -m shoptrail`` and for ``spark-submit``."""

from shoptrail.cli import main

if __name__ == "__main__":
    main()
