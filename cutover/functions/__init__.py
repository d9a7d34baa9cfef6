"""Field rules and text predicates as Spark column expressions."""
