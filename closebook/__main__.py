"""CLI entry point for ``python -m closebook`` and ``spark-submit closebook/__main__.py``."""

from closebook.cli import main

raise SystemExit(main())
