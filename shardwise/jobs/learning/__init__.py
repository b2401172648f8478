"""Machine learning models trained on vectors and word counts."""
