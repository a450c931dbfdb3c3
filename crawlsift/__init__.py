"""crawlsift: structured datasets from stored web-page captures, on Spark."""
