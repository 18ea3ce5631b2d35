"""Native Spark SQL column expressions, evaluated row by row in generated code."""
