"""DataFrame operators: detail build, aggregates, bands, reports, data quality, deliveries."""
