"""CLI entry point for ``python -m balancete`` and ``spark-submit``."""

from balancete.cli import main

raise SystemExit(main())
