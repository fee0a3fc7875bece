"""DataFrame -> DataFrame steps built from Spark's relational operators."""
