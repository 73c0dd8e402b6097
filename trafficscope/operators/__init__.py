"""DataFrame-to-DataFrame operators: parsing, assignment, thresholds, k-means, augmentation."""
