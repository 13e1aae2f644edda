"""Jobs over the feed's tables. Each public ``*_query`` takes (spark, data_dir) and returns a DataFrame."""
