"""Data sources: the landing folder, warehouse tables and Parquet snapshots."""
