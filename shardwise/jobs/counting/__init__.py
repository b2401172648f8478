"""Word counts and histograms."""
