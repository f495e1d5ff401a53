"""DataFrame operators: preparation, joins, features, classifiers and rate reports."""
