"""General-purpose Spark utilities shared by the other packages."""
