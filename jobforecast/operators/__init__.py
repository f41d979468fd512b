"""DataFrame transformations for extraction, cleaning, encoding and reporting."""
