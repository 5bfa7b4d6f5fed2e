"""DataFrame-to-DataFrame building blocks: identities, staging, the value model, views
and data-quality checks. Nothing here collects data to the driver."""
