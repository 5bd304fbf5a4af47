"""Domain-agnostic DataFrame operators. Each keeps partitions balanced under heavy key skew."""
