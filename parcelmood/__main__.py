"""Entry point for `python -m parcelmood` and `spark-submit`."""

from parcelmood.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
