"""DataFrame transformations: the cohort rules and the skew-safe joins, lookups and ranking they depend on."""
