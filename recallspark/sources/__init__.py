"""Sources and sinks: landed tables, API pages, manifests, Parquet, CSV and JSON."""
