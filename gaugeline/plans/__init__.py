"""Job definitions. Each reads tables from a data directory, writes any output and returns a result.

A job is a function ``job(spark, data_dir, ...)``. Jobs that write output or depend on the limits
also take :class:`gaugeline.Settings`, and jobs intended for a daily schedule take
:class:`gaugeline.Days`. Where a job can be expressed in SQL, ``sql/<job>.sql`` has the equivalent.
"""
