"""Where data comes from and goes to: Parquet source tables, CSV files and manifests, JDBC databases."""
