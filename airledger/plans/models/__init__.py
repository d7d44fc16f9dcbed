"""Models that impute missing source data: labels, burned area and recent years."""
