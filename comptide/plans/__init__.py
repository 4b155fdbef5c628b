"""Jobs of the compensation domain, each a Spark plan over the tables."""
