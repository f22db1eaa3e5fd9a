"""Query plans: the warehouse refresh and every report built on the star schema."""
