"""The analytics jobs, each a function of DataFrames plus a folder runner."""
