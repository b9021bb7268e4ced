"""bazaarlens: Spark jobs for a marketplace listing collector.

The library turns landed search responses, fetched listing pages and an offer
feed into a de-duplicated master table of listings, reads product codes (UPC,
EAN) from page text, keeps the master current in batch or with Structured
Streaming, and prices products to find underpriced listings.

Every public function is a DataFrame transformation (or a job built from
them); nothing is collected to the driver.
"""

__all__ = ["schemas", "session"]
