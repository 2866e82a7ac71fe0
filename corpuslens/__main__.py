"""Entry point for ``python -m corpuslens`` and ``spark-submit``."""

from corpuslens.cli import main

if __name__ == "__main__":
    main()
