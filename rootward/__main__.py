"""Entry point for ``python -m rootward`` and ``spark-submit``."""

from rootward.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
