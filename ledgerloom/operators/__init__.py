"""DataFrame operators: filters, joins, aggregates, checks, versions, skew handling."""
