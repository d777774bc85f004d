"""Named jobs over folders of tables: each takes (spark, base_dir) plus parameters and returns a DataFrame."""
