"""CLI entry point for ``python -m shardwise`` and ``spark-submit``."""

from shardwise.cli import main

if __name__ == "__main__":
    main()
