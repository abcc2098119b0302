"""Entry point for ``python -m clonetally`` and ``spark-submit``."""

from clonetally.cli import launch

if __name__ == "__main__":
    launch()
