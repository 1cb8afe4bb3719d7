"""Spark SQL expression builders. They take and return SQL strings, and the expressions run entirely in the JVM."""
