"""DataFrame operators for profiling, preprocessing, splitting, class balancing and evaluation."""
