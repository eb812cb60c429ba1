"""Pure DataFrame transformations for the star schema: staging, dimensions, facts and signals."""
