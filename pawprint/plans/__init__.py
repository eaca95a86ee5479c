"""Jobs: the operators composed into the loads and reports a data team runs.

Every job function here takes ``(spark, source_dir)``, where ``source_dir`` is the
folder holding the landed, staged and keyed tables, and returns a DataFrame.
"""
