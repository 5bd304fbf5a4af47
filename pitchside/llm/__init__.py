"""Training corpus preparation: quality filters, deduplication, scans, archives and source mixing."""
