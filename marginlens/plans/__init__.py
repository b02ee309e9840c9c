"""Plans: the staging layer, the star schema and the reports built on it."""
