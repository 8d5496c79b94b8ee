"""Jobs, models and reports, organized by domain.

In each package, the modules define DataFrame transformations, and `queries` applies them to the input
tables as functions of `(spark, data_dir)`. The `sql` folders contain reference implementations in plain SQL.
"""
