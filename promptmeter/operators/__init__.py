"""DataFrame → DataFrame operators: ingest, warehouse tables, filters, forecasts, encoding."""
