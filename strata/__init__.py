"""strata: a retail warehouse on Spark.

Extract snapshots are staged with a verified fingerprint, merged into type 2
histories, modelled into a snowflake of dimensions and a sales fact, checked
for integrity and reported on, all as DataFrame jobs.
"""
