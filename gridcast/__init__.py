"""gridcast: a daily fantasy football pipeline on Spark.

Raw league feeds become base tables, wide statistics and fantasy points; projections,
salary matching and lineup search run as DataFrame and MLlib jobs. See README.md.
"""
