"""Entry point for ``python -m haulstream`` and ``spark-submit``."""

from haulstream.cli import main

if __name__ == "__main__":
    main()
