"""DataFrame operators: staging, quality checks, the star schema, intake validation and top-k."""
