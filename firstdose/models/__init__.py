"""Statistical models for a cohort. Spark aggregates the rows; only sums and coefficients leave the executors."""
