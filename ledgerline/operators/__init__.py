"""DataFrame operators: rollups, baselines, counterparts, windows, joins and rules."""
