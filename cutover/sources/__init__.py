"""Reading and writing tables: Parquet inputs, delimited dialects, raw lines, type inference."""
