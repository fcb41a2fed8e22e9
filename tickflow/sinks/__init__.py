"""Writers: Parquet lake versions, CSV and JSON exports, JDBC tables."""
