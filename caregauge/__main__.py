"""Entry point for ``python -m caregauge`` and ``spark-submit``."""

from caregauge.cli import main

if __name__ == "__main__":
    main()
