"""Data quality audits of source records and cohort rule decisions."""
