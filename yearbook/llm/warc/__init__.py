"""Web archive (WARC, ISO 28500) support: a Spark data source and page archiving with payload deduplication."""
