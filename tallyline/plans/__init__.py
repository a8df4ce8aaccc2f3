"""Whole jobs: batch KPI runs, report datasets, upserts by export file, incremental loads."""
