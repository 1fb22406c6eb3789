"""Entry point for ``python -m retally`` and ``spark-submit``."""

from retally.cli import main

raise SystemExit(main())
