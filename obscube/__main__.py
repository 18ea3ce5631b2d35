"""Entry point for ``python -m obscube`` and for ``spark-submit``."""

from obscube.cli import main

if __name__ == "__main__":
    main()
