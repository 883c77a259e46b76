"""Named jobs over a folder of raw Parquet tables.

Each job is ``job(spark, tables_dir, **parameters) -> DataFrame``; parameters default to
the documented presets.  Jobs that must persist a table write it under the shared
output area (see ``quarry.session.output_root``) and return it read back.
"""
