"""Reading and writing the shop's data: Parquet tables, raw JSON exports and versioned stores."""
