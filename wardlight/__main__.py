"""Run with ``python -m wardlight``, or pass this file to ``spark-submit``."""

from wardlight.cli import main

if __name__ == "__main__":
    main()
