"""Table-agnostic helpers for monetary arithmetic, joins, ranking and hierarchies."""
