"""Data processing for fare collection: crawl planning, page parsing and coverage checks."""
