"""Models that impute missing posting fields and cluster titles and companies for comparison."""
