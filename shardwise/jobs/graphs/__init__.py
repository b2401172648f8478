"""Graph jobs over directed, weighted edge lists with ``src``, ``dst`` and ``weight`` columns."""
