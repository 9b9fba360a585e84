"""DataFrame-to-DataFrame operators: keys, joins, cleaning, dimensions, facts, checks, reports."""
