"""Reusable DataFrame operators: versions, filters, joins, aggregates, reshaping and ordering."""
