"""Named queries: functions of ``(spark, data_dir)`` that run with the default settings.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To set the directory
or other settings, call ``barlab.jobs``, ``barlab.streaming`` or ``barlab.operators`` directly.
"""
