"""Generic DataFrame operators: shaping, joins, replicate summaries, quantiles and fits."""
