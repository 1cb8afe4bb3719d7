"""A card-transaction warehouse and fraud report on PySpark."""
