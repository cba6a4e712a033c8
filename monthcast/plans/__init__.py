"""Jobs over a warehouse folder, each returning a DataFrame, with DuckDB reference SQL beside them."""
