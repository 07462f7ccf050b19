"""Scheduled jobs that read deliveries or dated snapshots and maintain stored tables. All are safe to rerun."""
