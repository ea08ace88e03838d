"""sightline: Spark jobs over tab-separated sighting reports.

* ``sightline.functions``: the line-format rules as column expressions.
* ``sightline.sources``: table loaders and text input and output.
* ``sightline.operators``: DataFrame-to-DataFrame operators.
* ``sightline.plans``: queries over a folder of tables, file-to-file jobs and
  the ingest store.
* ``sightline.streaming``: Structured Streaming versions of the jobs.
"""
