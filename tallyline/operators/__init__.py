"""DataFrame transformations. Operators return a DataFrame; jobs are responsible for writing results."""
