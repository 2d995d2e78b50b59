"""Scans of the landed tables and Parquet tables with committed versions."""
