"""DataFrame-to-DataFrame steps: ingestion, features, tree, metrics, forecasts, reports."""
