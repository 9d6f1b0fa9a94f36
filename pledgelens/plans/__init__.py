"""The reports and jobs.  Each report maps prepared DataFrames to a lazy DataFrame."""
