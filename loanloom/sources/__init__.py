"""Data sources and sinks: CSV deliveries, Parquet exports, warehouse tables and relational databases."""
