"""End-to-end plans composed from the cohort steps and configured for the two registries."""
