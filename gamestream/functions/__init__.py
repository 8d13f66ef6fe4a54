"""Column functions built from Spark SQL expressions: JSON handling, text cleaning, hashing."""
