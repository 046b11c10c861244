"""Parsers for raw inputs (landed lines, CSV, LIBSVM text, listing HTML) and sinks."""
