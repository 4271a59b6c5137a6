"""End-to-end compositions: the dashboard reports, the extraction crawl and the load."""
