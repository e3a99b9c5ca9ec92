"""Column-level helpers: exact money arithmetic and parsing of raw text and JSON."""
