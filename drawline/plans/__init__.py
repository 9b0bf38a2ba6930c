"""Jobs: the lending report and its results, quality checks, merges and refreshes."""
