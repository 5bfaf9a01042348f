"""Jobs composed from the operators: sensors, earthquakes, shop documents, patients, ML.

Each public job takes ``(spark, base_dir, ...)``, reads its input tables from
``base_dir`` and returns a DataFrame; jobs that write take or create a warehouse folder.
"""
