"""Query plans that preserve parallelism when data is skewed towards one key or partition."""
