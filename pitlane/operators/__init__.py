"""DataFrame-to-DataFrame building blocks: cleaning, profiles, splits, moments, the exact solver, fitting, scoring,
lap-feed and run-record reductions, joins."""
