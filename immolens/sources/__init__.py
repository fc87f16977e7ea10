"""Readers and writers of the crawl tables, exports and the snapshot log."""
