"""Forecasting jobs, organized by domain.

Most modules have three layers: DataFrame-to-DataFrame transformations; a job that adds
validation, quarantine and writes to an output directory; and a query function that takes
``(spark, data_dir)`` and runs the job on a directory of landing tables with the settings in
``defaults``. A ``.sql`` file next to a module provides a simple reference implementation, and
the tests compare the two.
"""
