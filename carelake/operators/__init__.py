"""DataFrame operators: staging, silver, quality checks, analytics and profiling."""
