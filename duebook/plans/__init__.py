"""DataFrame utilities that keep partitions balanced under key skew."""
