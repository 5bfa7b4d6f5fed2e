"""Column-expression helpers; everything here stays inside Spark's generated code except
the name-cleaning pandas UDF, which only sees distinct spellings."""
