"""Entry point for `python -m certloom` and spark-submit."""

from certloom.cli import main

if __name__ == "__main__":
    main()
